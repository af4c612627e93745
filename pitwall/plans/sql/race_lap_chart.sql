-- race_lap_chart: expected result in DuckDB SQL over the raw tables as views.
WITH has AS (SELECT track, bool_or(number IS NOT NULL) AS has_number FROM laps GROUP BY track),
k0 AS (SELECT l.* EXCLUDE (number), COALESCE(CASE WHEN h.has_number THEN l.number ELSE l.driver_number END, 0) AS number
  FROM laps l JOIN has h USING (track)),
k AS (SELECT * EXCLUDE (lap_number),
  COALESCE(lap_number, row_number() OVER (PARTITION BY track, number ORDER BY row_ord)) AS lap_number FROM k0),
e AS (SELECT track, number, lap_number, row_ord, (CASE WHEN regexp_full_match(regexp_replace(elapsed, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(elapsed, '^\s+|\s+$', '', 'g') AS DOUBLE)
      WHEN regexp_full_match(regexp_replace(elapsed, '^\s+|\s+$', '', 'g'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}')
      THEN list_sum(list_transform(string_split(ltrim(regexp_replace(elapsed, '^\s+|\s+$', '', 'g'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(regexp_replace(elapsed, '^\s+|\s+$', '', 'g'), ':')) - i)))
      ELSE 0.0 END) AS e FROM k),
c AS (SELECT track, number, lap_number, e AS elapsed_seconds FROM e WHERE lap_number >= 1 AND e > 0
  QUALIFY row_number() OVER (PARTITION BY track, number, lap_number ORDER BY row_ord DESC) = 1),
p AS (SELECT *, row_number() OVER w AS position,
  elapsed_seconds - min(elapsed_seconds) OVER (PARTITION BY track, lap_number) AS gap_leader_seconds,
  elapsed_seconds - lag(elapsed_seconds) OVER w AS gap_ahead_seconds
  FROM c WINDOW w AS (PARTITION BY track, lap_number ORDER BY elapsed_seconds, number))
SELECT *, lag(position) OVER (PARTITION BY track, number ORDER BY lap_number) - position AS places_gained FROM p
