-- stint_features: expected result in DuckDB SQL over the raw tables as views.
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
f AS (SELECT track, number, start_row_ord,
  CASE WHEN min(lap_number) = max(lap_number) THEN 0.0 ELSE greatest(COALESCE(regr_slope(t, lap_number), 0.0), 0.0) END AS lap_time_degradation_slope,
  CASE WHEN min(t) = max(t) OR min(lap_number) = max(lap_number) THEN 0.0 ELSE COALESCE(corr(t, lap_number) ^ 2, 0.0) END AS lap_time_consistency,
  CASE WHEN bool_and(sector_1 = 0) THEN 0.03 WHEN min(lap_number) = max(lap_number) THEN 0.0 ELSE greatest(COALESCE(regr_slope(sector_1, lap_number), 0.0), 0.0) END AS sector_1_degradation_slope,
  CASE WHEN bool_and(sector_2 = 0) THEN 0.03 WHEN min(lap_number) = max(lap_number) THEN 0.0 ELSE greatest(COALESCE(regr_slope(sector_2, lap_number), 0.0), 0.0) END AS sector_2_degradation_slope,
  CASE WHEN bool_and(sector_3 = 0) THEN 0.03 WHEN min(lap_number) = max(lap_number) THEN 0.0 ELSE greatest(COALESCE(regr_slope(sector_3, lap_number), 0.0), 0.0) END AS sector_3_degradation_slope,
  avg(COALESCE(top_speed, 0.0)) AS avg_top_speed, avg(COALESCE(kph, 0.0)) AS avg_kph,
  avg(CASE WHEN lap_improvement > 0 THEN 1.0 ELSE 0.0 END) AS lap_improvement_ratio,
  avg(CASE WHEN regexp_matches(flag_at_fl, 'FCY|SC') THEN 1.0 ELSE 0.0 END) AS caution_flag_ratio,
  var_pop(t) AS lap_time_variance, 1 / (1 + var_pop(t)) AS performance_consistency,
  CAST(5 AS INTEGER) AS stint_length, max(lap_number) AS cumulative_laps
  FROM cur GROUP BY track, number, start_row_ord)
SELECT * FROM f
