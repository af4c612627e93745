-- evaluate_tire: expected result in DuckDB SQL over the raw tables as views.
WITH t AS (WITH raw_laps AS (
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
c AS (SELECT track, number, start_row_ord, avg(nullif(sector_1, 0)) AS m1, avg(nullif(sector_2, 0)) AS m2, avg(nullif(sector_3, 0)) AS m3, avg(t) AS mt
   FROM cur GROUP BY ALL),
x AS (SELECT track, number, start_row_ord, count(*) AS m, avg(nullif(sector_1, 0)) AS m1, avg(nullif(sector_2, 0)) AS m2, avg(nullif(sector_3, 0)) AS m3, avg(t) AS mt
   FROM nxt GROUP BY ALL)
SELECT track, number, start_row_ord, CASE WHEN c.m1 IS NOT NULL AND x.m1 IS NOT NULL AND c.m1 > 0 THEN least(0.5, greatest(0.001, (x.m1 - c.m1) / x.m)) ELSE 0.03 END AS degradation_s1, CASE WHEN c.m2 IS NOT NULL AND x.m2 IS NOT NULL AND c.m2 > 0 THEN least(0.5, greatest(0.001, (x.m2 - c.m2) / x.m)) ELSE 0.03 END AS degradation_s2, CASE WHEN c.m3 IS NOT NULL AND x.m3 IS NOT NULL AND c.m3 > 0 THEN least(0.5, greatest(0.001, (x.m3 - c.m3) / x.m)) ELSE 0.03 END AS degradation_s3,
  CASE WHEN c.mt > 0 AND x.mt > 0 THEN least(1.0, greatest(0.001, (x.mt - c.mt) / x.m)) ELSE 0.05 END AS grip_loss_rate
FROM c JOIN x USING (track, number, start_row_ord)
), o AS (WITH raw_laps AS (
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
c AS (SELECT track, number, start_row_ord, avg(nullif(sector_1, 0)) AS m1, avg(nullif(sector_2, 0)) AS m2, avg(nullif(sector_3, 0)) AS m3 FROM cur GROUP BY ALL),
x AS (SELECT track, number, start_row_ord, count(*) AS m, avg(nullif(sector_1, 0)) AS m1, avg(nullif(sector_2, 0)) AS m2, avg(nullif(sector_3, 0)) AS m3 FROM nxt GROUP BY ALL),
r AS (SELECT track, number, start_row_ord, CASE WHEN c.m1 IS NOT NULL AND x.m1 IS NOT NULL AND c.m1 > 0 THEN least(0.5, greatest(0.001, (x.m1 - c.m1) / x.m)) ELSE 0.03 END AS degradation_s1, CASE WHEN c.m2 IS NOT NULL AND x.m2 IS NOT NULL AND c.m2 > 0 THEN least(0.5, greatest(0.001, (x.m2 - c.m2) / x.m)) ELSE 0.03 END AS degradation_s2, CASE WHEN c.m3 IS NOT NULL AND x.m3 IS NOT NULL AND c.m3 > 0 THEN least(0.5, greatest(0.001, (x.m3 - c.m3) / x.m)) ELSE 0.03 END AS degradation_s3 FROM c JOIN x USING (track, number, start_row_ord))
SELECT track, number, start_row_ord,
  CAST(CASE WHEN (degradation_s1 + degradation_s2 + degradation_s3) / 3 <= 0 THEN 20
    ELSE least(30, greatest(5, floor(0.2 / ((degradation_s1 + degradation_s2 + degradation_s3) / 3)))) END AS INTEGER) AS optimal_stint_length
FROM r
),
j AS (SELECT * FROM t LEFT JOIN o USING (track, number, start_row_ord))
SELECT count(*) AS rows, count(DISTINCT track) AS tracks,
  avg(CASE WHEN CAST(degradation_s1 BETWEEN 0.01 AND 0.5 AS INTEGER) + CAST(degradation_s2 BETWEEN 0.01 AND 0.5 AS INTEGER)
    + CAST(degradation_s3 BETWEEN 0.01 AND 0.5 AS INTEGER) >= 2 THEN 1.0 ELSE 0.0 END) AS valid_rate_share,
  avg(CASE WHEN optimal_stint_length BETWEEN 5 AND 30 THEN 1.0 ELSE 0.0 END) AS valid_length_share
FROM j
