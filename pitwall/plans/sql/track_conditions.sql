-- track_conditions: expected result in DuckDB SQL over the raw tables as views.
WITH a AS (SELECT track, avg(CASE WHEN track_temp IS NULL OR track_temp = 0 THEN 30.0 ELSE track_temp END) AS tt, avg(COALESCE(air_temp, 25.0)) AS air, avg(humidity) AS h,
   avg(pressure) AS p, var_samp(CASE WHEN track_temp IS NULL OR track_temp = 0 THEN 30.0 ELSE track_temp END) AS v, true AS has FROM weather GROUP BY track),
t AS (SELECT DISTINCT track FROM laps)
SELECT t.track, CASE WHEN has THEN tt ELSE 35.0 END AS avg_track_temp, CASE WHEN has THEN air ELSE 25.0 END AS avg_air_temp,
  CASE WHEN has THEN h ELSE 50.0 END AS humidity_level, CASE WHEN has THEN p ELSE 1013.0 END AS pressure_level,
  CASE WHEN has THEN v ELSE 5.0 END AS track_temp_variance, CASE WHEN has THEN v ELSE 2.0 END AS temp_variance
FROM t LEFT JOIN a USING (track)
