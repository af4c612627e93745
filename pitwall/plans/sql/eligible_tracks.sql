-- eligible_tracks: expected result in DuckDB SQL over the raw tables as views.
WITH l AS (SELECT track, count(*) AS n FROM laps GROUP BY track)
SELECT l.track, l.n >= 3 AS tire,
  l.n >= 3 AND (SELECT count(*) FROM telemetry t WHERE t.track = l.track) >= 5 AS fuel,
  l.n >= 3 AND (SELECT count(*) FROM results r WHERE r.track = l.track) >= 1 AS strategy,
  l.n >= 5 AND (SELECT count(*) FROM weather w WHERE w.track = l.track) >= 3 AS weather
FROM l
