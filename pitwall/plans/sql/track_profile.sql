-- track_profile: expected result in DuckDB SQL over the raw tables as views.
WITH t AS (SELECT track FROM laps UNION SELECT track FROM results UNION SELECT track FROM telemetry UNION SELECT track FROM weather)
SELECT track, CAST(CASE track WHEN 'barber' THEN 0.8 WHEN 'cota' THEN 0.6 WHEN 'indianapolis' THEN 0.5 WHEN 'road_america' THEN 0.7 WHEN 'sebring' THEN 0.9 WHEN 'sonoma' THEN 0.8 WHEN 'virginia' THEN 0.75 ELSE 0.7 END AS DOUBLE) AS track_wear_factor,
  CAST(CASE track WHEN 'barber' THEN 0.6 WHEN 'cota' THEN 0.8 WHEN 'indianapolis' THEN 0.9 WHEN 'road_america' THEN 0.7 WHEN 'sebring' THEN 0.5 WHEN 'sonoma' THEN 0.4 WHEN 'virginia' THEN 0.6 ELSE 0.5 END AS DOUBLE) AS overtaking_factor,
  CAST(CASE WHEN contains(lower(track), 'barber') THEN 0.8 WHEN contains(lower(track), 'cota') THEN 0.5 WHEN contains(lower(track), 'indianapolis') THEN 0.6 WHEN contains(lower(track), 'road_america') THEN 0.5 WHEN contains(lower(track), 'sebring') THEN 0.8 WHEN contains(lower(track), 'sonoma') THEN 0.8 WHEN contains(lower(track), 'virginia') THEN 0.5 ELSE 0.6 END AS DOUBLE) AS tire_abrasiveness,
  CAST(CASE WHEN contains(lower(track), 'barber') THEN 0.8 WHEN contains(lower(track), 'cota') THEN 0.5 WHEN contains(lower(track), 'indianapolis') THEN 0.3 WHEN contains(lower(track), 'road_america') THEN 0.5 WHEN contains(lower(track), 'sebring') THEN 0.8 WHEN contains(lower(track), 'sonoma') THEN 0.8 WHEN contains(lower(track), 'virginia') THEN 0.5 ELSE 0.3 END AS DOUBLE) AS strategy_abrasiveness,
  CAST(CASE WHEN contains(lower(track), 'barber') THEN 0.8 WHEN contains(lower(track), 'cota') THEN 1.2 WHEN contains(lower(track), 'indianapolis') THEN 1.0 WHEN contains(lower(track), 'road_america') THEN 1.2 WHEN contains(lower(track), 'sebring') THEN 1.0 WHEN contains(lower(track), 'sonoma') THEN 0.8 WHEN contains(lower(track), 'virginia') THEN 1.0 ELSE 1.0 END AS DOUBLE) AS track_length_factor,
  CAST(CASE WHEN contains(lower(track), 'barber') THEN 0.8 WHEN contains(lower(track), 'cota') THEN 1.2 WHEN contains(lower(track), 'indianapolis') THEN 1.0 WHEN contains(lower(track), 'road_america') THEN 1.2 WHEN contains(lower(track), 'sebring') THEN 0.8 WHEN contains(lower(track), 'sonoma') THEN 0.8 WHEN contains(lower(track), 'virginia') THEN 1.0 ELSE 0.8 END AS DOUBLE) AS track_fuel_factor,
  CAST(CASE track WHEN 'barber' THEN 0.8 WHEN 'cota' THEN 0.65 WHEN 'indianapolis' THEN 0.5 WHEN 'road_america' THEN 0.9 WHEN 'sebring' THEN 0.85 WHEN 'sonoma' THEN 0.75 WHEN 'virginia' THEN 0.7 ELSE 0.7 END AS DOUBLE) AS weather_sensitivity
FROM t
