-- competitive_position: expected result in DuckDB SQL over the raw tables as views.
WITH cp AS (SELECT r.row_ord, r.track, COALESCE(r.number, 0) AS number, count(*) OVER (PARTITION BY r.track) AS total_competitors,
   COALESCE(CASE WHEN regexp_full_match(regexp_replace(position, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN TRY_CAST(regexp_replace(position, '^\s+|\s+$', '', 'g') AS BIGINT) END, 999) AS pos, (CASE WHEN regexp_full_match(ltrim(regexp_replace(gap_first, '^\s+|\s+$', '', 'g'), '+-'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(ltrim(regexp_replace(gap_first, '^\s+|\s+$', '', 'g'), '+-') AS DOUBLE) WHEN regexp_full_match(ltrim(regexp_replace(gap_first, '^\s+|\s+$', '', 'g'), '+-'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(ltrim(regexp_replace(gap_first, '^\s+|\s+$', '', 'g'), '+-'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(ltrim(regexp_replace(gap_first, '^\s+|\s+$', '', 'g'), '+-'), ':')) - i))) ELSE 0.0 END) AS gap_to_leader_seconds, (CASE WHEN regexp_full_match(ltrim(regexp_replace(gap_previous, '^\s+|\s+$', '', 'g'), '+-'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(ltrim(regexp_replace(gap_previous, '^\s+|\s+$', '', 'g'), '+-') AS DOUBLE) WHEN regexp_full_match(ltrim(regexp_replace(gap_previous, '^\s+|\s+$', '', 'g'), '+-'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(ltrim(regexp_replace(gap_previous, '^\s+|\s+$', '', 'g'), '+-'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(ltrim(regexp_replace(gap_previous, '^\s+|\s+$', '', 'g'), '+-'), ':')) - i))) ELSE 0.0 END) AS gap_to_next_seconds,
   CASE WHEN r.laps IS NULL OR r.laps = 0 THEN 0.5 ELSE COALESCE(r.fl_lapnum, 0) / r.laps END AS fastest_lap_timing,
   COALESCE(r.fl_kph, 0.0) AS fastest_lap_speed, r.laps AS rlaps
  FROM results r)
SELECT row_ord, total_competitors, pos / total_competitors AS position_normalized, gap_to_leader_seconds, gap_to_next_seconds,
  fastest_lap_timing, fastest_lap_speed, CAST(pos = 1 AS INTEGER) AS is_race_leader, CAST(pos <= 5 AS INTEGER) AS is_top_5,
  CAST(pos BETWEEN 6 AND 15 AS INTEGER) AS is_midfield
FROM cp
