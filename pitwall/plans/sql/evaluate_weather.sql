-- evaluate_weather: expected result in DuckDB SQL over the raw tables as views.
WITH s AS (SELECT row_ord, track, (CASE track WHEN 'barber' THEN 0.8 WHEN 'cota' THEN 0.65 WHEN 'indianapolis' THEN 0.5 WHEN 'road_america' THEN 0.9 WHEN 'sebring' THEN 0.85 WHEN 'sonoma' THEN 0.75 WHEN 'virginia' THEN 0.7 ELSE 0.7 END) * (0.08 * abs(COALESCE(air_temp, 25.0) - 22) + CASE WHEN COALESCE(rain, 0) > 0 THEN 2.5 + 0.5 * rain ELSE 0 END + 0.02 * abs(COALESCE(humidity, 50.0) - 50) + 0.1 * COALESCE(wind_speed, 0.0)) AS impact, 'heuristic' AS source FROM weather
)
SELECT count(*) AS rows, avg(CASE WHEN impact BETWEEN -5 AND 5 THEN 1.0 ELSE 0.0 END) AS valid_share, avg(impact) AS mean,
  max(impact) - min(impact) AS spread FROM s
