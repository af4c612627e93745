-- evaluate_fuel: expected result in DuckDB SQL over the raw tables as views.
WITH s AS (WITH tel AS (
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
  GROUP BY vl.track, vl.vehicle_id, vl.lap),
roll AS (SELECT track, vehicle_id, COALESCE(lap, 0) AS lap, count(*) AS samples, avg(COALESCE(speed, 0.0)) AS avg_speed,
  avg(abs(COALESCE(accx_can, 0.0))) AS ax, avg(abs(COALESCE(accy_can, 0.0))) AS ay, avg(COALESCE(gear, 0)) AS avg_gear
  FROM tel WHERE ts IS NOT NULL GROUP BY track, vehicle_id, COALESCE(lap, 0) HAVING count(*) >= 5),
m AS (SELECT roll.*, l.top_speed, l.lap_time FROM roll JOIN nl USING (track, vehicle_id, lap) JOIN laps l ON l.row_ord = nl.matched_row_ord),
sf AS (SELECT track, vehicle_id, lap,
   greatest(1.5, 2.5 + 1.2 * COALESCE(avg_speed, 120.0) / 150 + 0.8 * (CASE WHEN regexp_full_match(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(lap_time, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), ':')) - i))) ELSE 0.0 END) / 100 + 1.5 * COALESCE((ax + ay) / 2, 0.4)) AS predicted_fuel
   FROM m)
SELECT *, 'heuristic' AS source FROM sf
)
SELECT count(*) AS rows, avg(CASE WHEN predicted_fuel BETWEEN 1.5 AND 4 THEN 1.0 ELSE 0.0 END) AS valid_share,
  avg(predicted_fuel) AS mean, stddev_pop(predicted_fuel) AS std, min(predicted_fuel) AS min, max(predicted_fuel) AS max FROM s
