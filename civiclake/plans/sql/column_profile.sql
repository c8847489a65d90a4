-- Per table and column: rows, nulls, distinct values and longest value.
WITH u AS (
  SELECT 'dvf_mutations' AS table_name, column_name, value FROM (SELECT CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END FROM dvf_mutations) AS s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'logements_sociaux' AS table_name, column_name, value FROM (SELECT CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END FROM logements_sociaux) AS s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'colleges' AS table_name, column_name, value FROM (SELECT CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END FROM colleges) AS s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'ecoles_elementaires' AS table_name, column_name, value FROM (SELECT CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END FROM ecoles_elementaires) AS s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'ecoles_maternelles' AS table_name, column_name, value FROM (SELECT CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END FROM ecoles_maternelles) AS s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'espaces_verts' AS table_name, column_name, value FROM (SELECT CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END FROM espaces_verts) AS s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'pavda_points' AS table_name, column_name, value FROM (SELECT CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END FROM pavda_points) AS s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
rc AS (
  SELECT 'dvf_mutations' AS table_name, count(*) AS row_count FROM dvf_mutations
  UNION ALL
  SELECT 'logements_sociaux' AS table_name, count(*) AS row_count FROM logements_sociaux
  UNION ALL
  SELECT 'colleges' AS table_name, count(*) AS row_count FROM colleges
  UNION ALL
  SELECT 'ecoles_elementaires' AS table_name, count(*) AS row_count FROM ecoles_elementaires
  UNION ALL
  SELECT 'ecoles_maternelles' AS table_name, count(*) AS row_count FROM ecoles_maternelles
  UNION ALL
  SELECT 'espaces_verts' AS table_name, count(*) AS row_count FROM espaces_verts
  UNION ALL
  SELECT 'pavda_points' AS table_name, count(*) AS row_count FROM pavda_points
)
SELECT u.table_name, u.column_name, any_value(rc.row_count) AS row_count, count(*) - count(value) AS null_count,
  count(DISTINCT value) AS distinct_count, CAST(max(length(value)) AS INTEGER) AS max_chars,
  count(*) - count(value) = any_value(rc.row_count) AS all_null
FROM u JOIN rc USING (table_name) GROUP BY u.table_name, u.column_name
