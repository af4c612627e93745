-- curated_roundtrip: expected result in DuckDB SQL over the raw tables as views.
SELECT track, count(*) AS rows, count(DISTINCT row_ord) AS distinct_row_ord, min(row_ord) AS min_row_ord, max(row_ord) AS max_row_ord
FROM laps GROUP BY track
