-- Inferred type of each column: bigint, double or string.
WITH u AS (
  SELECT 'dvf_mutations' AS table_name, column_name, value FROM (SELECT CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END FROM dvf_mutations) AS s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'logements_sociaux' AS table_name, column_name, value FROM (SELECT CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END FROM logements_sociaux) AS s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'espaces_verts' AS table_name, column_name, value FROM (SELECT CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END FROM espaces_verts) AS s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'pavda_points' AS table_name, column_name, value FROM (SELECT CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END FROM pavda_points) AS s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
a AS (
  SELECT table_name, column_name, count(value) AS non_null,
    count(*) FILTER (WHERE regexp_matches(value, '^[+-]?\d+$') AND TRY_CAST(value AS BIGINT) IS NOT NULL) AS ints,
    count(*) FILTER (WHERE regexp_matches(value, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) AS nums
  FROM u GROUP BY 1, 2
)
SELECT table_name, column_name,
  CASE WHEN non_null = 0 THEN 'string' WHEN ints = non_null THEN 'bigint' WHEN nums = non_null THEN 'double' ELSE 'string' END AS inferred_type,
  non_null
FROM a
