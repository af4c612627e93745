-- encode_labels: expected result in DuckDB SQL over the raw tables as views.
WITH s AS (WITH raw_laps AS (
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
pat AS (SELECT track, number, count(*) AS lap_rows, count(*) FILTER (WHERE regexp_replace(pit_time, '^\s+|\s+$', '', 'g') <> '') AS stops,
   avg(CASE WHEN regexp_matches(flag_at_fl, 'FCY|SC') THEN 1.0 ELSE 0.0 END) AS caution FROM lp GROUP BY track, number),
pp AS (SELECT r.row_ord, CASE WHEN r.laps > 0 THEN least(1.0, r.laps / 50) ELSE 0.5 END AS race_duration_factor,
   CASE WHEN r.laps > 0 THEN 1 / (COALESCE(stops, 0) + 1.0) ELSE 0.3 END AS stint_length_ratio,
   CASE WHEN r.laps > 0 THEN COALESCE(caution, 0.0) ELSE 0.1 END AS caution_flag_ratio
  FROM results r LEFT JOIN pat p ON p.track = r.track AND p.number = COALESCE(r.number, 0)),
cp AS (SELECT r.row_ord, r.track, COALESCE(r.number, 0) AS number, count(*) OVER (PARTITION BY r.track) AS total_competitors,
   COALESCE(CASE WHEN regexp_full_match(regexp_replace(position, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN TRY_CAST(regexp_replace(position, '^\s+|\s+$', '', 'g') AS BIGINT) END, 999) AS pos, (CASE WHEN regexp_full_match(ltrim(regexp_replace(gap_first, '^\s+|\s+$', '', 'g'), '+-'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(ltrim(regexp_replace(gap_first, '^\s+|\s+$', '', 'g'), '+-') AS DOUBLE) WHEN regexp_full_match(ltrim(regexp_replace(gap_first, '^\s+|\s+$', '', 'g'), '+-'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(ltrim(regexp_replace(gap_first, '^\s+|\s+$', '', 'g'), '+-'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(ltrim(regexp_replace(gap_first, '^\s+|\s+$', '', 'g'), '+-'), ':')) - i))) ELSE 0.0 END) AS gap_to_leader_seconds, (CASE WHEN regexp_full_match(ltrim(regexp_replace(gap_previous, '^\s+|\s+$', '', 'g'), '+-'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(ltrim(regexp_replace(gap_previous, '^\s+|\s+$', '', 'g'), '+-') AS DOUBLE) WHEN regexp_full_match(ltrim(regexp_replace(gap_previous, '^\s+|\s+$', '', 'g'), '+-'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(ltrim(regexp_replace(gap_previous, '^\s+|\s+$', '', 'g'), '+-'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(ltrim(regexp_replace(gap_previous, '^\s+|\s+$', '', 'g'), '+-'), ':')) - i))) ELSE 0.0 END) AS gap_to_next_seconds,
   CASE WHEN r.laps IS NULL OR r.laps = 0 THEN 0.5 ELSE COALESCE(r.fl_lapnum, 0) / r.laps END AS fastest_lap_timing,
   COALESCE(r.fl_kph, 0.0) AS fastest_lap_speed, r.laps AS rlaps
  FROM results r),
perf AS (SELECT track, number, count(*) AS n, min(lap_number) = max(lap_number) AS xc, regr_slope(t, lap_number) AS st FROM lp GROUP BY ALL),
j AS (SELECT cp.row_ord, cp.track, cp.number,
   CASE WHEN n < 3 THEN 0.1 WHEN xc THEN 0.0 ELSE greatest(st, 0.0) END AS d, pos / total_competitors AS p,
   gap_to_next_seconds AS g, gap_to_leader_seconds AS lead, pp.caution_flag_ratio AS c,
   CASE WHEN contains(lower(cp.track), 'barber') THEN 0.8 WHEN contains(lower(cp.track), 'cota') THEN 0.5
     WHEN contains(lower(cp.track), 'indianapolis') THEN 0.3 WHEN contains(lower(cp.track), 'road_america') THEN 0.5
     WHEN contains(lower(cp.track), 'sebring') THEN 0.8 WHEN contains(lower(cp.track), 'sonoma') THEN 0.8
     WHEN contains(lower(cp.track), 'virginia') THEN 0.5 ELSE 0.3 END AS a
  FROM cp JOIN perf USING (track, number) JOIN pp USING (row_ord))
SELECT row_ord, track, number,
  CASE WHEN c > 0.2 THEN 'middle'
       WHEN g > 0 AND g < 5 AND p <= 0.3 THEN CASE WHEN d > 0.1 THEN 'undercut' ELSE 'overcut' END
       WHEN (CASE WHEN d > 0.15 THEN 2 WHEN d > 0.08 THEN 1 ELSE 0 END) + (CASE WHEN a > 0.7 THEN 1 ELSE 0 END)
          + (CASE WHEN p <= 0.1 THEN -2 WHEN p >= 0.7 THEN 2 ELSE 0 END) + (CASE WHEN lead > 30 THEN 1 ELSE 0 END) >= 3 THEN 'early'
       WHEN (CASE WHEN d > 0.15 THEN 2 WHEN d > 0.08 THEN 1 ELSE 0 END) + (CASE WHEN a > 0.7 THEN 1 ELSE 0 END)
          + (CASE WHEN p <= 0.1 THEN -2 WHEN p >= 0.7 THEN 2 ELSE 0 END) + (CASE WHEN lead > 30 THEN 1 ELSE 0 END) <= -2 THEN 'late'
       ELSE 'middle' END AS strategy
FROM j
)
SELECT strategy, CAST(row_number() OVER (ORDER BY strategy) - 1 AS INTEGER) AS label_index, count(*) AS rows FROM s GROUP BY strategy
