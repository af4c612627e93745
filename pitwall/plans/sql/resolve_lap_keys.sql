-- resolve_lap_keys: expected result in DuckDB SQL over the raw tables as views.
WITH has AS (SELECT track, bool_or(number IS NOT NULL) AS has_number FROM laps GROUP BY track),
k AS (SELECT l.row_ord, l.track, COALESCE(CASE WHEN h.has_number THEN l.number ELSE l.driver_number END, 0) AS number, l.lap_number
      FROM laps l JOIN has h USING (track))
SELECT row_ord, track, number,
  COALESCE(lap_number, row_number() OVER (PARTITION BY track, number ORDER BY row_ord)) AS lap_number
FROM k
