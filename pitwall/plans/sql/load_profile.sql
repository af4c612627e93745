-- load_profile: expected result in DuckDB SQL over the raw tables as views.
WITH cat AS (SELECT DISTINCT regexp_extract(regexp_extract(path, '[^/]*$'), '^(.+)_(pit_data|race_data|telemetry_data|weather_data)\.csv$', 1) AS track
  FROM landing_files WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '(.+)_(pit_data|race_data|telemetry_data|weather_data)\.csv')
   AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')),
u AS (
SELECT cat.track, 'pit_data' AS table_name, CASE WHEN COALESCE(n, 0) > 0 THEN 'loaded' ELSE 'missing' END AS status,
  COALESCE(n, 0) AS rows, CAST(39 AS INTEGER) AS columns,
  CASE WHEN COALESCE(n, 0) > 0 THEN 100.0 * nulls / (n * 39) ELSE 0.0 END AS null_percent, CAST([] AS VARCHAR[]) AS missing_required
FROM cat LEFT JOIN (SELECT track, count(*) AS n, sum(CAST("number" IS NULL AS INTEGER) + CAST("driver_number" IS NULL AS INTEGER) + CAST("lap_number" IS NULL AS INTEGER) + CAST("lap_time" IS NULL AS INTEGER) + CAST("lap_improvement" IS NULL AS INTEGER) + CAST("crossing_finish_line_in_pit" IS NULL AS INTEGER) + CAST("s1" IS NULL AS INTEGER) + CAST("s1_improvement" IS NULL AS INTEGER) + CAST("s2" IS NULL AS INTEGER) + CAST("s2_improvement" IS NULL AS INTEGER) + CAST("s3" IS NULL AS INTEGER) + CAST("s3_improvement" IS NULL AS INTEGER) + CAST("kph" IS NULL AS INTEGER) + CAST("elapsed" IS NULL AS INTEGER) + CAST("hour" IS NULL AS INTEGER) + CAST("s1_large" IS NULL AS INTEGER) + CAST("s2_large" IS NULL AS INTEGER) + CAST("s3_large" IS NULL AS INTEGER) + CAST("top_speed" IS NULL AS INTEGER) + CAST("pit_time" IS NULL AS INTEGER) + CAST("class" IS NULL AS INTEGER) + CAST("group" IS NULL AS INTEGER) + CAST("manufacturer" IS NULL AS INTEGER) + CAST("flag_at_fl" IS NULL AS INTEGER) + CAST("s1_seconds" IS NULL AS INTEGER) + CAST("s2_seconds" IS NULL AS INTEGER) + CAST("s3_seconds" IS NULL AS INTEGER) + CAST("im1a_time" IS NULL AS INTEGER) + CAST("im1a_elapsed" IS NULL AS INTEGER) + CAST("im1_time" IS NULL AS INTEGER) + CAST("im1_elapsed" IS NULL AS INTEGER) + CAST("im2a_time" IS NULL AS INTEGER) + CAST("im2a_elapsed" IS NULL AS INTEGER) + CAST("im2_time" IS NULL AS INTEGER) + CAST("im2_elapsed" IS NULL AS INTEGER) + CAST("im3a_time" IS NULL AS INTEGER) + CAST("im3a_elapsed" IS NULL AS INTEGER) + CAST("fl_time" IS NULL AS INTEGER) + CAST("fl_elapsed" IS NULL AS INTEGER)) AS nulls FROM laps GROUP BY track) a USING (track)
UNION ALL
SELECT cat.track, 'race_data' AS table_name, CASE WHEN COALESCE(n, 0) > 0 THEN 'loaded' ELSE 'missing' END AS status,
  COALESCE(n, 0) AS rows, CAST(28 AS INTEGER) AS columns,
  CASE WHEN COALESCE(n, 0) > 0 THEN 100.0 * nulls / (n * 28) ELSE 0.0 END AS null_percent, list_filter([CASE WHEN COALESCE(h_laps, 0) = 0 THEN 'laps' END, CASE WHEN COALESCE(h_number, 0) = 0 THEN 'number' END, CASE WHEN COALESCE(h_position, 0) = 0 THEN 'position' END, CASE WHEN COALESCE(h_status, 0) = 0 THEN 'status' END, CASE WHEN COALESCE(h_total_time, 0) = 0 THEN 'total_time' END], lambda x: x IS NOT NULL) AS missing_required
FROM cat LEFT JOIN (SELECT track, count(*) AS n, sum(CAST("position" IS NULL AS INTEGER) + CAST("number" IS NULL AS INTEGER) + CAST("status" IS NULL AS INTEGER) + CAST("laps" IS NULL AS INTEGER) + CAST("total_time" IS NULL AS INTEGER) + CAST("gap_first" IS NULL AS INTEGER) + CAST("gap_previous" IS NULL AS INTEGER) + CAST("fl_lapnum" IS NULL AS INTEGER) + CAST("fl_time" IS NULL AS INTEGER) + CAST("fl_kph" IS NULL AS INTEGER) + CAST("class" IS NULL AS INTEGER) + CAST("group" IS NULL AS INTEGER) + CAST("division" IS NULL AS INTEGER) + CAST("vehicle" IS NULL AS INTEGER) + CAST("tires" IS NULL AS INTEGER) + CAST("ecm_participant_id" IS NULL AS INTEGER) + CAST("ecm_team_id" IS NULL AS INTEGER) + CAST("ecm_category_id" IS NULL AS INTEGER) + CAST("ecm_car_id" IS NULL AS INTEGER) + CAST("ecm_brand_id" IS NULL AS INTEGER) + CAST("ecm_country_id" IS NULL AS INTEGER) + CAST("extra_7" IS NULL AS INTEGER) + CAST("extra_8" IS NULL AS INTEGER) + CAST("extra_9" IS NULL AS INTEGER) + CAST("sort_key" IS NULL AS INTEGER) + CAST("driver_extra_3" IS NULL AS INTEGER) + CAST("driver_extra_4" IS NULL AS INTEGER) + CAST("driver_extra_5" IS NULL AS INTEGER)) AS nulls, count("laps") AS h_laps, count("number") AS h_number, count("position") AS h_position, count("status") AS h_status, count("total_time") AS h_total_time FROM results GROUP BY track) a USING (track)
UNION ALL
SELECT cat.track, 'telemetry_data' AS table_name, CASE WHEN COALESCE(n, 0) > 0 THEN 'loaded' ELSE 'missing' END AS status,
  COALESCE(n, 0) AS rows, CAST(9 AS INTEGER) AS columns,
  CASE WHEN COALESCE(n, 0) > 0 THEN 100.0 * nulls / (n * 9) ELSE 0.0 END AS null_percent, list_filter([CASE WHEN COALESCE(h_lap, 0) = 0 THEN 'lap' END, CASE WHEN COALESCE(h_speed, 0) = 0 THEN 'speed' END, CASE WHEN COALESCE(h_timestamp, 0) = 0 THEN 'timestamp' END, CASE WHEN COALESCE(h_vehicle_id, 0) = 0 THEN 'vehicle_id' END], lambda x: x IS NOT NULL) AS missing_required
FROM cat LEFT JOIN (SELECT track, count(*) AS n, sum(CAST("timestamp" IS NULL AS INTEGER) + CAST("vehicle_id" IS NULL AS INTEGER) + CAST("meta_session" IS NULL AS INTEGER) + CAST("lap" IS NULL AS INTEGER) + CAST("outing" IS NULL AS INTEGER) + CAST("gear" IS NULL AS INTEGER) + CAST("accx_can" IS NULL AS INTEGER) + CAST("accy_can" IS NULL AS INTEGER) + CAST("speed" IS NULL AS INTEGER)) AS nulls, count("lap") AS h_lap, count("speed") AS h_speed, count("timestamp") AS h_timestamp, count("vehicle_id") AS h_vehicle_id FROM telemetry GROUP BY track) a USING (track)
UNION ALL
SELECT cat.track, 'weather_data' AS table_name, CASE WHEN COALESCE(n, 0) > 0 THEN 'loaded' ELSE 'missing' END AS status,
  COALESCE(n, 0) AS rows, CAST(9 AS INTEGER) AS columns,
  CASE WHEN COALESCE(n, 0) > 0 THEN 100.0 * nulls / (n * 9) ELSE 0.0 END AS null_percent, list_filter([CASE WHEN COALESCE(h_air_temp, 0) = 0 THEN 'air_temp' END, CASE WHEN COALESCE(h_time_utc_seconds, 0) = 0 THEN 'time_utc_seconds' END, CASE WHEN COALESCE(h_track_temp, 0) = 0 THEN 'track_temp' END], lambda x: x IS NOT NULL) AS missing_required
FROM cat LEFT JOIN (SELECT track, count(*) AS n, sum(CAST("time_utc_seconds" IS NULL AS INTEGER) + CAST("time_utc_str" IS NULL AS INTEGER) + CAST("air_temp" IS NULL AS INTEGER) + CAST("track_temp" IS NULL AS INTEGER) + CAST("humidity" IS NULL AS INTEGER) + CAST("pressure" IS NULL AS INTEGER) + CAST("wind_speed" IS NULL AS INTEGER) + CAST("wind_direction" IS NULL AS INTEGER) + CAST("rain" IS NULL AS INTEGER)) AS nulls, count("air_temp") AS h_air_temp, count("time_utc_seconds") AS h_time_utc_seconds, count("track_temp") AS h_track_temp FROM weather GROUP BY track) a USING (track))
SELECT *, len(missing_required) = 0 AND status = 'loaded' AS compliant FROM u
