-- lap_telemetry_rollup: expected result in DuckDB SQL over the raw tables as views.
WITH tel AS (
  SELECT row_ord, track, vehicle_id, lap, gear, speed, accx_can, accy_can,
    CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?Z?')
         THEN TRY_CAST(rtrim(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), 'Z') AS TIMESTAMP) END AS ts
  FROM telemetry
)
SELECT track, vehicle_id, COALESCE(lap, 0) AS lap, count(*) AS samples, avg(COALESCE(speed, 0.0)) AS avg_speed,
  max(COALESCE(speed, 0.0)) AS max_speed, 1 / (1 + stddev_samp(COALESCE(speed, 0.0))) AS speed_consistency,
  avg(abs(COALESCE(accx_can, 0.0))) AS avg_longitudinal_accel, avg(abs(COALESCE(accy_can, 0.0))) AS avg_lateral_accel,
  avg(COALESCE(gear, 0)) AS avg_gear
FROM tel WHERE ts IS NOT NULL GROUP BY track, vehicle_id, COALESCE(lap, 0) HAVING count(*) >= 5
