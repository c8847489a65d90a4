-- Cells holding a missing-value token, per table, column and token.
WITH u AS (
  SELECT 'dvf_mutations' AS table_name, column_name, value FROM (UNPIVOT (SELECT * EXCLUDE (line_no, landed_at) FROM dvf_mutations) ON COLUMNS(*) INTO NAME column_name VALUE value) 
  UNION ALL
  SELECT 'logements_sociaux' AS table_name, column_name, value FROM (UNPIVOT (SELECT * EXCLUDE (line_no, landed_at) FROM logements_sociaux) ON COLUMNS(*) INTO NAME column_name VALUE value) 
  UNION ALL
  SELECT 'colleges' AS table_name, column_name, value FROM (UNPIVOT (SELECT * EXCLUDE (line_no, landed_at) FROM colleges) ON COLUMNS(*) INTO NAME column_name VALUE value) 
  UNION ALL
  SELECT 'ecoles_elementaires' AS table_name, column_name, value FROM (UNPIVOT (SELECT * EXCLUDE (line_no, landed_at) FROM ecoles_elementaires) ON COLUMNS(*) INTO NAME column_name VALUE value) 
  UNION ALL
  SELECT 'ecoles_maternelles' AS table_name, column_name, value FROM (UNPIVOT (SELECT * EXCLUDE (line_no, landed_at) FROM ecoles_maternelles) ON COLUMNS(*) INTO NAME column_name VALUE value) 
  UNION ALL
  SELECT 'espaces_verts' AS table_name, column_name, value FROM (UNPIVOT (SELECT * EXCLUDE (line_no, landed_at) FROM espaces_verts) ON COLUMNS(*) INTO NAME column_name VALUE value) 
  UNION ALL
  SELECT 'pavda_points' AS table_name, column_name, value FROM (UNPIVOT (SELECT * EXCLUDE (line_no, landed_at) FROM pavda_points) ON COLUMNS(*) INTO NAME column_name VALUE value) 
)
SELECT table_name, column_name, value AS token, count(*) AS cells FROM u WHERE value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY 1, 2, 3
