-- stint_driving_style: expected result in DuckDB SQL over the raw tables as views.
WITH raw_laps AS (
  SELECT *, regexp_replace(lap_time, '^\s+|\s+$', '', 'g') AS lt_s, regexp_replace(s1, '^\s+|\s+$', '', 'g') AS s1_s, regexp_replace(s2, '^\s+|\s+$', '', 'g') AS s2_s, regexp_replace(s3, '^\s+|\s+$', '', 'g') AS s3_s
  FROM laps
),
lp AS (
  SELECT row_ord, track, COALESCE(number, driver_number, 0) AS number, COALESCE(lap_number, 0) AS lap_number,
    lap_number AS raw_lap_number, number AS raw_number, driver_number,
    (CASE WHEN regexp_full_match(lt_s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(lt_s AS DOUBLE) WHEN regexp_full_match(lt_s, '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(lt_s, '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(lt_s, ':')) - i))) ELSE 0.0 END) AS t,
    CASE WHEN (s1_s IS NULL OR s1_s = '' OR s1_s IN ('None', 'nan', 'NaN', 'null', 'NULL')) THEN COALESCE(s1_seconds, 0.0) ELSE (CASE WHEN regexp_full_match(s1_s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(s1_s AS DOUBLE) WHEN regexp_full_match(s1_s, '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(s1_s, '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(s1_s, ':')) - i))) ELSE 0.0 END) END AS sector_1,
    CASE WHEN (s2_s IS NULL OR s2_s = '' OR s2_s IN ('None', 'nan', 'NaN', 'null', 'NULL')) THEN COALESCE(s2_seconds, 0.0) ELSE (CASE WHEN regexp_full_match(s2_s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(s2_s AS DOUBLE) WHEN regexp_full_match(s2_s, '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(s2_s, '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(s2_s, ':')) - i))) ELSE 0.0 END) END AS sector_2,
    CASE WHEN (s3_s IS NULL OR s3_s = '' OR s3_s IN ('None', 'nan', 'NaN', 'null', 'NULL')) THEN COALESCE(s3_seconds, 0.0) ELSE (CASE WHEN regexp_full_match(s3_s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(s3_s AS DOUBLE) WHEN regexp_full_match(s3_s, '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(s3_s, '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(s3_s, ':')) - i))) ELSE 0.0 END) END AS sector_3,
    kph, top_speed, lap_improvement, flag_at_fl, pit_time, lap_time, hour, elapsed
  FROM raw_laps
),
rk AS (SELECT lp.*, row_number() OVER (PARTITION BY track, number ORDER BY lap_number, row_ord) AS i,
   count(*) OVER (PARTITION BY track, number) AS n FROM lp),
starts AS (SELECT track, number, i AS i0, row_ord AS start_row_ord, n FROM rk WHERE n - i >= 6),
cur AS (SELECT s.track, s.number, s.start_row_ord, s.n, s.i0, r.* EXCLUDE (track, number, n)
   FROM starts s JOIN rk r ON r.track = s.track AND r.number = s.number AND r.i BETWEEN s.i0 AND s.i0 + 4),
nxt AS (SELECT s.track, s.number, s.start_row_ord, r.* EXCLUDE (track, number, n)
   FROM starts s JOIN rk r ON r.track = s.track AND r.number = s.number AND r.i BETWEEN s.i0 + 5 AND s.i0 + 9),
tel AS (
  SELECT row_ord, track, vehicle_id, lap, gear, speed, accx_can, accy_can,
    CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?Z?')
         THEN TRY_CAST(rtrim(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), 'Z') AS TIMESTAMP) END AS ts
  FROM telemetry
),
laps_set AS (SELECT DISTINCT track, number, start_row_ord, lap_number FROM cur),
smp AS (SELECT s.track, s.number, s.start_row_ord, COALESCE(o.accx_can, 0.0) AS ax, COALESCE(o.accy_can, 0.0) AS ay,
   COALESCE(o.gear, 0) AS g, COALESCE(o.speed, 0.0) AS sp
  FROM laps_set s JOIN tel o ON o.track = s.track AND o.ts IS NOT NULL AND COALESCE(o.lap, 0) = s.lap_number
   AND o.vehicle_id = printf('GR86-%03d-000', s.number)),
a AS (SELECT track, number, start_row_ord, count(*) AS n, avg(abs(ay)) AS lat, avg(CASE WHEN ax < -0.3 THEN 1.0 ELSE 0.0 END) AS brk,
   avg(CASE WHEN g BETWEEN 2 AND 6 THEN 1.0 ELSE 0.0 END) AS gu, var_samp(sp) AS v FROM smp GROUP BY ALL),
st AS (SELECT DISTINCT track, number, start_row_ord FROM cur)
SELECT st.track, st.number, st.start_row_ord, COALESCE(lat, 0.5) AS estimated_lateral_force, COALESCE(brk, 0.3) AS estimated_braking_force,
  COALESCE(gu, 0.7) AS gear_usage_efficiency, CASE WHEN n IS NULL OR n < 2 THEN 0.6 ELSE least(1.0, v / 500) END AS driving_aggressiveness
FROM st LEFT JOIN a USING (track, number, start_row_ord)
