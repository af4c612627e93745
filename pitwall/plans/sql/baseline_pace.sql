-- baseline_pace: expected result in DuckDB SQL over the raw tables as views.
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
c AS (SELECT track, number, count(*) AS n, list_sort(list(t)) AS ts FROM lp GROUP BY track, number)
SELECT track, number,
  CASE WHEN n < 3 THEN list_avg(ts) ELSE median(v) END AS baseline
FROM (SELECT track, number, n, ts, unnest(ts[1:greatest(2, floor(0.4 * n)::BIGINT)]) AS v FROM c)
GROUP BY track, number, n, ts
