-- track_catalog: expected result in DuckDB SQL over the raw tables as views.
WITH cat AS (SELECT DISTINCT regexp_extract(regexp_extract(path, '[^/]*$'), '^(.+)_(pit_data|race_data|telemetry_data|weather_data)\.csv$', 1) AS track
  FROM landing_files WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '(.+)_(pit_data|race_data|telemetry_data|weather_data)\.csv')
   AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.'))
SELECT track FROM cat ORDER BY track
