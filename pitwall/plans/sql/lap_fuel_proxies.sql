-- lap_fuel_proxies: expected result in DuckDB SQL over the raw tables as views.
WITH l AS (SELECT row_ord, kph, regexp_replace(lap_time, '^\s+|\s+$', '', 'g') AS s FROM laps)
SELECT row_ord, 1.0 / (COALESCE((CASE WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(s AS DOUBLE) WHEN regexp_full_match(s, '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(s, '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(s, ':')) - i))) ELSE NULL END), 1.0) + 0.1) AS fuel_efficiency_est, 0.02 * COALESCE(kph, 0.0) AS fuel_consumption_rate FROM l
