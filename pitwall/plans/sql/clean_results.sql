-- clean_results: expected result in DuckDB SQL over the raw tables as views.
WITH r AS (SELECT *, regexp_replace(position, '^\s+|\s+$', '', 'g') AS pos_s, regexp_replace(status, '^\s+|\s+$', '', 'g') AS st_s, regexp_replace(total_time, '^\s+|\s+$', '', 'g') AS tt_s,
   regexp_replace(fl_time, '^\s+|\s+$', '', 'g') AS fl_s, regexp_replace(gap_first, '^\s+|\s+$', '', 'g') AS g1_s, regexp_replace(gap_previous, '^\s+|\s+$', '', 'g') AS g2_s FROM results)
SELECT row_ord, track,
  COALESCE(CASE WHEN regexp_full_match(pos_s, '[+-]?\d+') THEN TRY_CAST(pos_s AS BIGINT) END, 999) AS position,
  COALESCE(number, 0) AS number, COALESCE(laps, 0) AS laps,
  CASE WHEN st_s IS NULL OR st_s = '' THEN 'Unknown' ELSE st_s END AS status,
  (CASE WHEN regexp_full_match(tt_s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(tt_s AS DOUBLE) WHEN regexp_full_match(tt_s, '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(tt_s, '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(tt_s, ':')) - i))) ELSE 0.0 END) AS total_time_seconds, (CASE WHEN regexp_full_match(fl_s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(fl_s AS DOUBLE) WHEN regexp_full_match(fl_s, '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(fl_s, '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(fl_s, ':')) - i))) ELSE 0.0 END) AS fl_time_seconds,
  (CASE WHEN regexp_full_match(ltrim(g1_s, '+-'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(ltrim(g1_s, '+-') AS DOUBLE) WHEN regexp_full_match(ltrim(g1_s, '+-'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(ltrim(g1_s, '+-'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(ltrim(g1_s, '+-'), ':')) - i))) ELSE 0.0 END) AS gap_first_seconds, (CASE WHEN regexp_full_match(ltrim(g2_s, '+-'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(ltrim(g2_s, '+-') AS DOUBLE) WHEN regexp_full_match(ltrim(g2_s, '+-'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(ltrim(g2_s, '+-'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(ltrim(g2_s, '+-'), ':')) - i))) ELSE 0.0 END) AS gap_previous_seconds,
  COALESCE(fl_lapnum, 0) AS fl_lapnum, COALESCE(fl_kph, 0.0) AS fl_kph
FROM r
