-- gear_changes: expected result in DuckDB SQL over the raw tables as views.
WITH tel AS (
  SELECT row_ord, track, vehicle_id, lap, gear, speed, accx_can, accy_can,
    CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?Z?')
         THEN TRY_CAST(rtrim(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), 'Z') AS TIMESTAMP) END AS ts
  FROM telemetry
),
d AS (SELECT track, vehicle_id, COALESCE(lap, 0) AS lap,
  abs(COALESCE(gear, 0) - lag(COALESCE(gear, 0)) OVER (PARTITION BY track, vehicle_id, COALESCE(lap, 0) ORDER BY ts, row_ord)) AS g
  FROM tel WHERE ts IS NOT NULL)
SELECT track, vehicle_id, lap, CAST(COALESCE(sum(g), 0) AS BIGINT) AS gear_changes FROM d GROUP BY track, vehicle_id, lap
