-- stint_pit_windows: expected result in DuckDB SQL over the raw tables as views.
WITH has AS (SELECT track, bool_or(number IS NOT NULL) AS has_number FROM laps GROUP BY track),
k0 AS (SELECT l.* EXCLUDE (number), COALESCE(CASE WHEN h.has_number THEN l.number ELSE l.driver_number END, 0) AS number
  FROM laps l JOIN has h USING (track)),
k AS (SELECT * EXCLUDE (lap_number),
  COALESCE(lap_number, row_number() OVER (PARTITION BY track, number ORDER BY row_ord)) AS lap_number FROM k0),
r AS (SELECT track, number, lap_number, row_ord, (CASE WHEN regexp_full_match(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(lap_time, '^\s+|\s+$', '', 'g') AS DOUBLE)
      WHEN regexp_full_match(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}')
      THEN list_sum(list_transform(string_split(ltrim(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), ':')) - i)))
      ELSE 0.0 END) AS t,
  COALESCE(bool_or(regexp_replace(pit_time, '^\s+|\s+$', '', 'g') <> '') OVER (PARTITION BY track, number, lap_number), false) AS pit
  FROM k),
s AS (SELECT r.*, 1 + (SELECT count(DISTINCT o.lap_number) FROM r o
    WHERE o.track = r.track AND o.number = r.number AND o.lap_number < r.lap_number AND o.pit) AS stint FROM r),
b AS (SELECT *, min(CASE WHEN t > 0 AND NOT pit THEN t END) OVER (PARTITION BY track, number, stint) AS best FROM s)
SELECT track, number, stint, min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(DISTINCT lap_number) AS laps,
  bool_or(pit) AS ends_in_pit, min(best) AS best_lap_seconds,
  avg(t - best) FILTER (WHERE t > 0 AND NOT pit) AS mean_pace_drop,
  arg_max(t - best, (lap_number, row_ord)) FILTER (WHERE t > 0 AND NOT pit) AS final_pace_drop
FROM b GROUP BY track, number, stint
