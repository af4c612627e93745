-- clean_telemetry: expected result in DuckDB SQL over the raw tables as views.
WITH tel AS (
  SELECT row_ord, track, vehicle_id, lap, gear, speed, accx_can, accy_can,
    CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?Z?')
         THEN TRY_CAST(rtrim(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), 'Z') AS TIMESTAMP) END AS ts
  FROM telemetry
)
SELECT row_ord, track, ts, vehicle_id, COALESCE(lap, 0) AS lap, COALESCE(gear, 0) AS gear,
  COALESCE(speed, 0.0) AS speed, COALESCE(accx_can, 0.0) AS accx_can, COALESCE(accy_can, 0.0) AS accy_can,
  sqrt(COALESCE(accx_can, 0.0) ^ 2 + COALESCE(accy_can, 0.0) ^ 2) AS total_acceleration
FROM tel WHERE ts IS NOT NULL
