-- session_weather_impact: expected result in DuckDB SQL over the raw tables as views.
WITH a AS (SELECT track, avg(COALESCE(air_temp, 0.0)) AS air,
   avg(CASE WHEN COALESCE(track_temp, 0.0) = 0 THEN 25.0 ELSE track_temp END) AS tt, max(COALESCE(rain, 0)) AS rain FROM weather GROUP BY track),
t AS (SELECT DISTINCT track FROM laps)
SELECT t.track, COALESCE(0.03 * (air - 25), 0.0) AS temp_impact, COALESCE(0.02 * (tt - 35), 0.0) AS track_temp_impact,
  COALESCE(1.5 * rain, 0.0) AS rain_impact, 0.03 * (air - 25) + 0.02 * (tt - 35) + 1.5 * rain AS total_weather_impact
FROM t LEFT JOIN a USING (track)
