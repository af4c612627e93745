-- conform_race_tables: expected result in DuckDB SQL over the raw tables as views.
WITH laps_cells AS (SELECT 'laps' AS table_name, * FROM (SELECT track, CAST(COLUMNS(* EXCLUDE (track, row_ord)) AS VARCHAR) FROM laps)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (track))))),
results_cells AS (SELECT 'results' AS table_name, * FROM (SELECT track, CAST(COLUMNS(* EXCLUDE (track, row_ord)) AS VARCHAR) FROM results)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (track))))),
telemetry_cells AS (SELECT 'telemetry' AS table_name, * FROM (SELECT track, CAST(COLUMNS(* EXCLUDE (track, row_ord)) AS VARCHAR) FROM telemetry)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (track))))),
cells AS (SELECT *, regexp_replace(v, '^\s+|\s+$', '', 'g') AS s
  FROM (FROM laps_cells UNION ALL FROM results_cells UNION ALL FROM telemetry_cells))
SELECT track, table_name, column_name, count(*) AS rows, count(*) FILTER (WHERE CASE
    WHEN v IS NULL OR v IN ('nan', 'None') THEN true
    WHEN table_name = 'results' AND column_name = 'position' THEN NOT regexp_full_match(s, '[+-]?\d+') OR TRY_CAST(s AS BIGINT) IS NULL
    WHEN table_name = 'telemetry' AND column_name = 'timestamp'
      THEN NOT regexp_full_match(s, '\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?Z?') OR TRY_CAST(rtrim(s, 'Z') AS TIMESTAMP) IS NULL
    ELSE false END) AS unfit
FROM cells GROUP BY track, table_name, column_name
