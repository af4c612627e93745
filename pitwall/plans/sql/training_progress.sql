-- training_progress: expected result in DuckDB SQL over the raw tables as views.
WITH cat AS (SELECT DISTINCT regexp_extract(regexp_extract(path, '[^/]*$'), '^(.+)_(pit_data|race_data|telemetry_data|weather_data)\.csv$', 1) AS track
  FROM landing_files WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '(.+)_(pit_data|race_data|telemetry_data|weather_data)\.csv')
   AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')),
done AS (SELECT DISTINCT track FROM track_manifest WHERE status = 'loaded')
SELECT count(*) AS total_tracks, count(done.track) AS processed, count(*) - count(done.track) AS remaining,
  CASE WHEN count(*) > 0 THEN 100.0 * count(done.track) / count(*) ELSE 0.0 END AS percent_complete
FROM cat LEFT JOIN done USING (track)
