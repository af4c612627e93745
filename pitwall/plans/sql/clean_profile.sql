-- clean_profile: expected result in DuckDB SQL over the raw tables as views.
WITH c_laps AS (WITH raw_laps AS (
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
)
SELECT row_ord, track, number, lap_number, t AS lap_time_seconds, COALESCE(kph, 0.0) AS kph,
  COALESCE(top_speed, 0.0) AS top_speed,
  t - min(t) OVER (PARTITION BY track, number) AS performance_drop,
  COALESCE(stddev_samp(t) OVER (PARTITION BY track, number), 0.0) AS consistency
FROM lp
),
c_results AS (WITH r AS (SELECT *, regexp_replace(position, '^\s+|\s+$', '', 'g') AS pos_s, regexp_replace(status, '^\s+|\s+$', '', 'g') AS st_s, regexp_replace(total_time, '^\s+|\s+$', '', 'g') AS tt_s,
   regexp_replace(fl_time, '^\s+|\s+$', '', 'g') AS fl_s, regexp_replace(gap_first, '^\s+|\s+$', '', 'g') AS g1_s, regexp_replace(gap_previous, '^\s+|\s+$', '', 'g') AS g2_s FROM results)
SELECT row_ord, track,
  COALESCE(CASE WHEN regexp_full_match(pos_s, '[+-]?\d+') THEN TRY_CAST(pos_s AS BIGINT) END, 999) AS position,
  COALESCE(number, 0) AS number, COALESCE(laps, 0) AS laps,
  CASE WHEN st_s IS NULL OR st_s = '' THEN 'Unknown' ELSE st_s END AS status,
  (CASE WHEN regexp_full_match(tt_s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(tt_s AS DOUBLE) WHEN regexp_full_match(tt_s, '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(tt_s, '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(tt_s, ':')) - i))) ELSE 0.0 END) AS total_time_seconds, (CASE WHEN regexp_full_match(fl_s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(fl_s AS DOUBLE) WHEN regexp_full_match(fl_s, '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(fl_s, '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(fl_s, ':')) - i))) ELSE 0.0 END) AS fl_time_seconds,
  (CASE WHEN regexp_full_match(ltrim(g1_s, '+-'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(ltrim(g1_s, '+-') AS DOUBLE) WHEN regexp_full_match(ltrim(g1_s, '+-'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(ltrim(g1_s, '+-'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(ltrim(g1_s, '+-'), ':')) - i))) ELSE 0.0 END) AS gap_first_seconds, (CASE WHEN regexp_full_match(ltrim(g2_s, '+-'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(ltrim(g2_s, '+-') AS DOUBLE) WHEN regexp_full_match(ltrim(g2_s, '+-'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(ltrim(g2_s, '+-'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(ltrim(g2_s, '+-'), ':')) - i))) ELSE 0.0 END) AS gap_previous_seconds,
  COALESCE(fl_lapnum, 0) AS fl_lapnum, COALESCE(fl_kph, 0.0) AS fl_kph
FROM r
),
c_telemetry AS (WITH tel AS (
  SELECT row_ord, track, vehicle_id, lap, gear, speed, accx_can, accy_can,
    CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?Z?')
         THEN TRY_CAST(rtrim(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), 'Z') AS TIMESTAMP) END AS ts
  FROM telemetry
)
SELECT row_ord, track, ts, vehicle_id, COALESCE(lap, 0) AS lap, COALESCE(gear, 0) AS gear,
  COALESCE(speed, 0.0) AS speed, COALESCE(accx_can, 0.0) AS accx_can, COALESCE(accy_can, 0.0) AS accy_can,
  sqrt(COALESCE(accx_can, 0.0) ^ 2 + COALESCE(accy_can, 0.0) ^ 2) AS total_acceleration
FROM tel WHERE ts IS NOT NULL
),
c_weather AS (WITH wc AS (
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
)
SELECT * FROM cw WHERE ts IS NOT NULL
),
tr AS (SELECT DISTINCT track FROM laps),
prof AS (
SELECT t.track, 'laps' AS table_name, CASE WHEN COALESCE(a.n, 0) = 0 THEN 'empty' ELSE 'valid' END AS status,
  COALESCE(a.n, 0) AS rows, CAST(9 AS INTEGER) AS columns,
  CASE WHEN COALESCE(a.n, 0) > 0 THEN 100.0 * a.nulls / (a.n * 9) ELSE 0.0 END AS null_percent,
  CASE WHEN COALESCE(a.n, 0) > 0 THEN 100.0 * a.zeros / (a.n * 9) ELSE 0.0 END AS zero_percent
FROM tr t LEFT JOIN (SELECT track, count(*) AS n, sum(CAST("row_ord" IS NULL AS INTEGER) + CAST("track" IS NULL AS INTEGER) + CAST("number" IS NULL AS INTEGER) + CAST("lap_number" IS NULL AS INTEGER) + CAST("lap_time_seconds" IS NULL AS INTEGER) + CAST("kph" IS NULL AS INTEGER) + CAST("top_speed" IS NULL AS INTEGER) + CAST("performance_drop" IS NULL AS INTEGER) + CAST("consistency" IS NULL AS INTEGER)) AS nulls, sum(COALESCE(CAST("row_ord" = 0 AS INTEGER), 0) + COALESCE(CAST("number" = 0 AS INTEGER), 0) + COALESCE(CAST("lap_number" = 0 AS INTEGER), 0) + COALESCE(CAST("lap_time_seconds" = 0 AS INTEGER), 0) + COALESCE(CAST("kph" = 0 AS INTEGER), 0) + COALESCE(CAST("top_speed" = 0 AS INTEGER), 0) + COALESCE(CAST("performance_drop" = 0 AS INTEGER), 0) + COALESCE(CAST("consistency" = 0 AS INTEGER), 0)) AS zeros FROM c_laps GROUP BY track) a USING (track)
UNION ALL SELECT t.track, 'results' AS table_name, CASE WHEN COALESCE(a.n, 0) = 0 THEN 'empty' ELSE 'valid' END AS status,
  COALESCE(a.n, 0) AS rows, CAST(12 AS INTEGER) AS columns,
  CASE WHEN COALESCE(a.n, 0) > 0 THEN 100.0 * a.nulls / (a.n * 12) ELSE 0.0 END AS null_percent,
  CASE WHEN COALESCE(a.n, 0) > 0 THEN 100.0 * a.zeros / (a.n * 12) ELSE 0.0 END AS zero_percent
FROM tr t LEFT JOIN (SELECT track, count(*) AS n, sum(CAST("row_ord" IS NULL AS INTEGER) + CAST("track" IS NULL AS INTEGER) + CAST("position" IS NULL AS INTEGER) + CAST("number" IS NULL AS INTEGER) + CAST("laps" IS NULL AS INTEGER) + CAST("status" IS NULL AS INTEGER) + CAST("total_time_seconds" IS NULL AS INTEGER) + CAST("fl_time_seconds" IS NULL AS INTEGER) + CAST("gap_first_seconds" IS NULL AS INTEGER) + CAST("gap_previous_seconds" IS NULL AS INTEGER) + CAST("fl_lapnum" IS NULL AS INTEGER) + CAST("fl_kph" IS NULL AS INTEGER)) AS nulls, sum(COALESCE(CAST("row_ord" = 0 AS INTEGER), 0) + COALESCE(CAST("position" = 0 AS INTEGER), 0) + COALESCE(CAST("number" = 0 AS INTEGER), 0) + COALESCE(CAST("laps" = 0 AS INTEGER), 0) + COALESCE(CAST("total_time_seconds" = 0 AS INTEGER), 0) + COALESCE(CAST("fl_time_seconds" = 0 AS INTEGER), 0) + COALESCE(CAST("gap_first_seconds" = 0 AS INTEGER), 0) + COALESCE(CAST("gap_previous_seconds" = 0 AS INTEGER), 0) + COALESCE(CAST("fl_lapnum" = 0 AS INTEGER), 0) + COALESCE(CAST("fl_kph" = 0 AS INTEGER), 0)) AS zeros FROM c_results GROUP BY track) a USING (track)
UNION ALL SELECT t.track, 'telemetry' AS table_name, CASE WHEN COALESCE(a.n, 0) = 0 THEN 'empty' ELSE 'valid' END AS status,
  COALESCE(a.n, 0) AS rows, CAST(10 AS INTEGER) AS columns,
  CASE WHEN COALESCE(a.n, 0) > 0 THEN 100.0 * a.nulls / (a.n * 10) ELSE 0.0 END AS null_percent,
  CASE WHEN COALESCE(a.n, 0) > 0 THEN 100.0 * a.zeros / (a.n * 10) ELSE 0.0 END AS zero_percent
FROM tr t LEFT JOIN (SELECT track, count(*) AS n, sum(CAST("row_ord" IS NULL AS INTEGER) + CAST("track" IS NULL AS INTEGER) + CAST("ts" IS NULL AS INTEGER) + CAST("vehicle_id" IS NULL AS INTEGER) + CAST("lap" IS NULL AS INTEGER) + CAST("gear" IS NULL AS INTEGER) + CAST("speed" IS NULL AS INTEGER) + CAST("accx_can" IS NULL AS INTEGER) + CAST("accy_can" IS NULL AS INTEGER) + CAST("total_acceleration" IS NULL AS INTEGER)) AS nulls, sum(COALESCE(CAST("row_ord" = 0 AS INTEGER), 0) + COALESCE(CAST("lap" = 0 AS INTEGER), 0) + COALESCE(CAST("gear" = 0 AS INTEGER), 0) + COALESCE(CAST("speed" = 0 AS INTEGER), 0) + COALESCE(CAST("accx_can" = 0 AS INTEGER), 0) + COALESCE(CAST("accy_can" = 0 AS INTEGER), 0) + COALESCE(CAST("total_acceleration" = 0 AS INTEGER), 0)) AS zeros FROM c_telemetry GROUP BY track) a USING (track)
UNION ALL SELECT t.track, 'weather' AS table_name, CASE WHEN COALESCE(a.n, 0) = 0 THEN 'empty' ELSE 'valid' END AS status,
  COALESCE(a.n, 0) AS rows, CAST(10 AS INTEGER) AS columns,
  CASE WHEN COALESCE(a.n, 0) > 0 THEN 100.0 * a.nulls / (a.n * 10) ELSE 0.0 END AS null_percent,
  CASE WHEN COALESCE(a.n, 0) > 0 THEN 100.0 * a.zeros / (a.n * 10) ELSE 0.0 END AS zero_percent
FROM tr t LEFT JOIN (SELECT track, count(*) AS n, sum(CAST("row_ord" IS NULL AS INTEGER) + CAST("track" IS NULL AS INTEGER) + CAST("ts" IS NULL AS INTEGER) + CAST("air_temp" IS NULL AS INTEGER) + CAST("track_temp" IS NULL AS INTEGER) + CAST("humidity" IS NULL AS INTEGER) + CAST("pressure" IS NULL AS INTEGER) + CAST("wind_speed" IS NULL AS INTEGER) + CAST("wind_direction" IS NULL AS INTEGER) + CAST("rain" IS NULL AS INTEGER)) AS nulls, sum(COALESCE(CAST("row_ord" = 0 AS INTEGER), 0) + COALESCE(CAST("air_temp" = 0 AS INTEGER), 0) + COALESCE(CAST("track_temp" = 0 AS INTEGER), 0) + COALESCE(CAST("humidity" = 0 AS INTEGER), 0) + COALESCE(CAST("pressure" = 0 AS INTEGER), 0) + COALESCE(CAST("wind_speed" = 0 AS INTEGER), 0) + COALESCE(CAST("wind_direction" = 0 AS INTEGER), 0) + COALESCE(CAST("rain" = 0 AS INTEGER), 0)) AS zeros FROM c_weather GROUP BY track) a USING (track))
SELECT *, CASE WHEN null_percent < 10 THEN 'good' WHEN null_percent < 30 THEN 'fair' ELSE 'poor' END AS grade FROM prof
