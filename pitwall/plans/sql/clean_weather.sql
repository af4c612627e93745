-- clean_weather: expected result in DuckDB SQL over the raw tables as views.
WITH wc AS (
  SELECT *, to_timestamp(time_utc_seconds)::TIMESTAMPTZ AT TIME ZONE 'UTC' AS f0,
    CASE WHEN regexp_full_match(regexp_replace(time_utc_str, '^\s+|\s+$', '', 'g'), '(?i)\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M') THEN try_strptime(upper(regexp_replace(time_utc_str, '^\s+|\s+$', '', 'g')), '%m/%d/%Y %I:%M:%S %p') END AS f1, CASE WHEN regexp_full_match(regexp_replace(time_utc_str, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(time_utc_str, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS f2, CASE WHEN regexp_full_match(regexp_replace(time_utc_str, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(time_utc_str, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M:%S') END AS f3,
    TIMESTAMP '2024-01-01 00:00:00' + INTERVAL 60 SECOND * (row_number() OVER (PARTITION BY track ORDER BY row_ord) - 1) AS f4
  FROM weather
),
src AS (SELECT track, CASE WHEN count(time_utc_seconds) > 0 THEN 0 WHEN count(f1) > 0 THEN 1 WHEN count(f2) > 0 THEN 2
          WHEN count(f3) > 0 THEN 3 ELSE 4 END AS s FROM wc GROUP BY track),
cw AS (
  SELECT row_ord, track, CASE s WHEN 0 THEN f0 WHEN 1 THEN f1 WHEN 2 THEN f2 WHEN 3 THEN f3 ELSE f4 END::TIMESTAMP AS ts,
    COALESCE(air_temp, 25.0) AS air_temp, CASE WHEN track_temp IS NULL OR track_temp = 0 THEN 30.0 ELSE track_temp END AS track_temp, humidity, pressure, wind_speed,
    wind_direction, rain
  FROM wc JOIN src USING (track)
)
SELECT * FROM cw WHERE ts IS NOT NULL
