-- parse_gap_columns: expected result in DuckDB SQL over the raw tables as views.
WITH r AS (SELECT row_ord, regexp_replace(gap_first, '^\s+|\s+$', '', 'g') AS g1_s, regexp_replace(gap_previous, '^\s+|\s+$', '', 'g') AS g2_s FROM results)
SELECT row_ord, (CASE WHEN regexp_full_match(ltrim(g1_s, '+-'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(ltrim(g1_s, '+-') AS DOUBLE) WHEN regexp_full_match(ltrim(g1_s, '+-'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(ltrim(g1_s, '+-'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(ltrim(g1_s, '+-'), ':')) - i))) ELSE 0.0 END) AS gap_first_seconds, (CASE WHEN regexp_full_match(ltrim(g2_s, '+-'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(ltrim(g2_s, '+-') AS DOUBLE) WHEN regexp_full_match(ltrim(g2_s, '+-'), '\+*-*(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') THEN list_sum(list_transform(string_split(ltrim(ltrim(g2_s, '+-'), '+-'), ':'), lambda v, i: CAST(v AS DOUBLE) * pow(60, len(string_split(ltrim(g2_s, '+-'), ':')) - i))) ELSE 0.0 END) AS gap_previous_seconds FROM r
