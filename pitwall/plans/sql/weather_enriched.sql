-- weather_enriched: expected result in DuckDB SQL over the raw tables as views.
WITH w AS (SELECT row_ord, COALESCE(air_temp, 25.0) AS T, CASE WHEN track_temp IS NULL OR track_temp = 0 THEN 30.0 ELSE track_temp END AS tt, COALESCE(humidity, 0.0) AS H,
  COALESCE(pressure, 0.0) AS P, COALESCE(wind_speed, 0.0) AS ws, COALESCE(wind_direction, 0) AS wd FROM weather),
e AS (SELECT *, 0.611 * exp(17.27 * T / (T + 237.3)) * H / 100 AS e,
   CASE WHEN H > 0 THEN 17.27 * T / (237.7 + T) + ln(H / 100) END AS g FROM w)
SELECT row_ord, tt - T AS temp_difference,
  least(1.3, greatest(1.0, 100 * (P - e) / (287.05 * (T + 273.15)))) AS air_density,
  CASE WHEN T < 27 THEN T ELSE T + 0.05 * (H - 50) END AS heat_index,
  237.7 * g / (17.27 - g) AS dew_point,
  0.08 * ws * (1 + 0.5 * abs(sin(radians(wd)))) AS wind_effect
FROM e
