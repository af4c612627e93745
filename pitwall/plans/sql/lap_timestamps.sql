-- lap_timestamps: expected result in DuckDB SQL over the raw tables as views.
WITH wc AS (
  SELECT *, to_timestamp(time_utc_seconds)::TIMESTAMPTZ AT TIME ZONE 'UTC' AS f0,
    CASE WHEN regexp_full_match(regexp_replace(time_utc_str, '^\s+|\s+$', '', 'g'), '(?i)\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M') THEN try_strptime(upper(regexp_replace(time_utc_str, '^\s+|\s+$', '', 'g')), '%m/%d/%Y %I:%M:%S %p') END AS f1, CASE WHEN regexp_full_match(regexp_replace(time_utc_str, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(time_utc_str, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS f2, CASE WHEN regexp_full_match(regexp_replace(time_utc_str, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(time_utc_str, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M:%S') END AS f3,
    TIMESTAMP '2024-01-01 00:00:00' + INTERVAL 60 SECOND * (row_number() OVER (PARTITION BY track ORDER BY row_ord) - 1) AS f4
  FROM weather
),
src AS (SELECT track, CASE WHEN count(time_utc_seconds) > 0 THEN 0 WHEN count(f1) > 0 THEN 1 WHEN count(f2) > 0 THEN 2
          WHEN count(f3) > 0 THEN 3 ELSE 4 END AS s FROM wc GROUP BY track),
cw AS (
  SELECT row_ord, track, CASE s WHEN 0 THEN f0 WHEN 1 THEN f1 WHEN 2 THEN f2 WHEN 3 THEN f3 ELSE f4 END::TIMESTAMP AS ts,
    COALESCE(air_temp, 25.0) AS air_temp, CASE WHEN track_temp IS NULL OR track_temp = 0 THEN 30.0 ELSE track_temp END AS track_temp, humidity, pressure, wind_speed,
    wind_direction, rain
  FROM wc JOIN src USING (track)
),
raw_laps AS (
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
tod AS (SELECT row_ord, regexp_replace(hour, '^\s+|\s+$', '', 'g') AS h_s, regexp_replace(elapsed, '^\s+|\s+$', '', 'g') AS e_s FROM laps),
srcl AS (SELECT track, bool_or(NOT (regexp_replace(hour, '^\s+|\s+$', '', 'g') IS NULL OR regexp_replace(hour, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(hour, '^\s+|\s+$', '', 'g') IN ('None', 'nan', 'NaN', 'null', 'NULL'))) AS has_h, bool_or(NOT (regexp_replace(elapsed, '^\s+|\s+$', '', 'g') IS NULL OR regexp_replace(elapsed, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(elapsed, '^\s+|\s+$', '', 'g') IN ('None', 'nan', 'NaN', 'null', 'NULL'))) AS has_e FROM laps GROUP BY track),
fw AS (SELECT track, CAST(min(ts) AS DATE) AS d FROM cw WHERE ts IS NOT NULL GROUP BY track),
day AS (SELECT s.track, s.has_h, s.has_e, COALESCE(c.race_date, fw.d) AS d,
          CASE WHEN c.race_date IS NOT NULL THEN c.utc_offset_minutes ELSE 0 END AS off
        FROM srcl s LEFT JOIN race_calendar c USING (track) LEFT JOIN fw USING (track)),
stamped AS (
  SELECT l.row_ord, l.track,
    CAST(d AS TIMESTAMP) + to_microseconds(CAST(round(1e6 * CASE
       WHEN has_h THEN (CASE WHEN regexp_full_match(h_s, '\d{1,2}:\d{2}:\d{2}(\.\d+)?')
              THEN CAST(split_part(h_s, ':', 1) AS DOUBLE) * 3600 + CAST(split_part(h_s, ':', 2) AS DOUBLE) * 60 + CAST(split_part(h_s, ':', 3) AS DOUBLE) END)
       WHEN has_e THEN 50400 + (CASE WHEN regexp_full_match(e_s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(e_s AS DOUBLE) WHEN regexp_full_match(e_s, '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(e_s, '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(e_s, ':')) - i))) ELSE NULL END)
       ELSE 50400 + 120 * (row_number() OVER (PARTITION BY l.track ORDER BY l.row_ord) - 1) END) AS BIGINT))
     - to_minutes(CAST(off AS BIGINT)) AS lap_ts_utc
  FROM laps l JOIN tod USING (row_ord) JOIN day USING (track)
),
lts AS (SELECT * FROM stamped WHERE lap_ts_utc IS NOT NULL)
SELECT row_ord, track, lap_ts_utc FROM lts
