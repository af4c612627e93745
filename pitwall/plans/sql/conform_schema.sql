-- conform_schema: expected result in DuckDB SQL over the raw tables as views.
-- Weather columns keep their types; NULL numbers take the column default
-- (track temperature 25, others 0) and a zero track temperature reads as 25.
-- Air temperature and both time columns stay NULL for cleaning to decide.
SELECT row_ord, track,
  CAST(time_utc_seconds AS BIGINT) AS time_utc_seconds,
  CAST(time_utc_str AS VARCHAR) AS time_utc_str,
  CAST(air_temp AS DOUBLE) AS air_temp,
  COALESCE(CASE WHEN track_temp = 0 THEN 25.0 ELSE track_temp END, 25.0) AS track_temp,
  COALESCE(humidity, 0.0) AS humidity,
  COALESCE(pressure, 0.0) AS pressure,
  COALESCE(wind_speed, 0.0) AS wind_speed,
  COALESCE(CAST(wind_direction AS BIGINT), 0) AS wind_direction,
  COALESCE(CAST(rain AS BIGINT), 0) AS rain
FROM weather
