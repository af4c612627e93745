-- live_timing_board: expected result in DuckDB SQL over the raw tables as views.
WITH l AS (SELECT track, COALESCE(number, driver_number, 0) AS number, lap_number, row_ord, (CASE WHEN regexp_full_match(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(lap_time, '^\s+|\s+$', '', 'g') AS DOUBLE)
      WHEN regexp_full_match(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}')
      THEN list_sum(list_transform(string_split(ltrim(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), ':')) - i)))
      ELSE 0.0 END) AS t, (CASE WHEN regexp_full_match(regexp_replace(elapsed, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(elapsed, '^\s+|\s+$', '', 'g') AS DOUBLE)
      WHEN regexp_full_match(regexp_replace(elapsed, '^\s+|\s+$', '', 'g'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}')
      THEN list_sum(list_transform(string_split(ltrim(regexp_replace(elapsed, '^\s+|\s+$', '', 'g'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(regexp_replace(elapsed, '^\s+|\s+$', '', 'g'), ':')) - i)))
      ELSE 0.0 END) AS e FROM laps),
c AS (SELECT track, number, lap_number, CASE WHEN t > 0 THEN t END AS t, CASE WHEN e > 0 THEN e END AS e FROM l
  QUALIFY lap_number IS NULL OR row_number() OVER (PARTITION BY track, number, lap_number ORDER BY row_ord DESC) = 1),
b AS (SELECT track, number, COALESCE(max(lap_number), 0) AS laps_completed,
  arg_max({'t': t, 'e': e}, lap_number) AS last, min(t) AS best_lap_seconds FROM c GROUP BY track, number)
SELECT track, number, row_number() OVER (PARTITION BY track ORDER BY laps_completed DESC, last.e NULLS LAST, number) AS position,
  laps_completed, last.t AS last_lap_seconds, last.e AS elapsed_seconds, best_lap_seconds FROM b
