-- incremental_refresh: expected result in DuckDB SQL over the raw tables as views.
WITH cat AS (SELECT DISTINCT regexp_extract(regexp_extract(path, '[^/]*$'), '^(.+)_(pit_data|race_data|telemetry_data|weather_data)\.csv$', 1) AS track
  FROM landing_files WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '(.+)_(pit_data|race_data|telemetry_data|weather_data)\.csv')
   AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')),
loads AS (
  SELECT cat.track, k.table_name, CASE k.table_name WHEN 'pit_data' THEN (SELECT count(*) FROM laps x WHERE x.track = cat.track)
     WHEN 'race_data' THEN (SELECT count(*) FROM results x WHERE x.track = cat.track)
     WHEN 'telemetry_data' THEN (SELECT count(*) FROM telemetry x WHERE x.track = cat.track)
     ELSE (SELECT count(*) FROM weather x WHERE x.track = cat.track) END AS rows_loaded
  FROM cat CROSS JOIN (VALUES ('pit_data'), ('race_data'), ('telemetry_data'), ('weather_data')) k(table_name))
SELECT track, table_name, rows_loaded FROM loads
WHERE track NOT IN (SELECT track FROM track_manifest WHERE status = 'loaded')
