-- nearest_lap: expected result in DuckDB SQL over the raw tables as views.
WITH tel AS (
  SELECT row_ord, track, vehicle_id, lap, gear, speed, accx_can, accy_can,
    CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?Z?')
         THEN TRY_CAST(rtrim(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), 'Z') AS TIMESTAMP) END AS ts
  FROM telemetry
),
vl AS (SELECT DISTINCT track, vehicle_id, lap FROM tel WHERE ts IS NOT NULL AND lap IS NOT NULL AND vehicle_id LIKE '%-000'),
nl AS (SELECT vl.track, vl.vehicle_id, vl.lap, arg_min(l.row_ord, (abs(l.lap_number - vl.lap), l.row_ord)) AS matched_row_ord,
   arg_min(l.lap_number, (abs(l.lap_number - vl.lap), l.row_ord)) AS matched_lap_number
  FROM vl JOIN laps l ON l.track = vl.track AND COALESCE(l.number, l.driver_number) = (CASE WHEN regexp_full_match(split_part(vl.vehicle_id, '-', 2), '[0-9]+') THEN COALESCE(TRY_CAST(split_part(vl.vehicle_id, '-', 2) AS BIGINT), 0) ELSE 0 END)
    AND abs(l.lap_number - vl.lap) <= 2
  GROUP BY vl.track, vl.vehicle_id, vl.lap)
SELECT * FROM nl
