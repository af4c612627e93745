-- overtaking_potential: expected result in DuckDB SQL over the raw tables as views.
WITH a AS (SELECT track, count(*) AS n, avg(COALESCE(kph, 0.0)) AS m, var_samp(COALESCE(kph, 0.0)) AS v FROM laps GROUP BY track)
SELECT track, 0.7 * (CASE track WHEN 'barber' THEN 0.6 WHEN 'cota' THEN 0.8 WHEN 'indianapolis' THEN 0.9 WHEN 'road_america' THEN 0.7
   WHEN 'sebring' THEN 0.5 WHEN 'sonoma' THEN 0.4 WHEN 'virginia' THEN 0.6 ELSE 0.5 END)
 + 0.3 * (CASE WHEN n = 1 THEN 1.0 WHEN m > 0 THEN least(1.0, 10 * v / (m + 1e-6)) ELSE 0.1 END) AS overtaking_potential
FROM a
