-- Kept housing cells whose text could not be typed.
WITH ht AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM logements_sociaux
),
k AS (SELECT * FROM ht WHERE coalesce(regexp_matches(code_postal, '^750(0[1-9]|1[0-9]|20)'), false))
SELECT line_no, 'annee' AS column_name, annee AS raw_value FROM k WHERE annee IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_matches(annee, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(annee AS DOUBLE) END) = floor((CASE WHEN regexp_matches(annee, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(annee AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(annee, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(annee AS DOUBLE) END) AS INTEGER) END) IS NULL
UNION ALL
SELECT line_no, 'nb_total' AS column_name, nb_total AS raw_value FROM k WHERE nb_total IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_matches(nb_total, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_total AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_total, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_total AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_total, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_total AS DOUBLE) END) AS BIGINT) END) IS NULL
UNION ALL
SELECT line_no, 'nb_plai' AS column_name, nb_plai AS raw_value FROM k WHERE nb_plai IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_matches(nb_plai, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plai AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_plai, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plai AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_plai, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plai AS DOUBLE) END) AS BIGINT) END) IS NULL
UNION ALL
SELECT line_no, 'nb_plus' AS column_name, nb_plus AS raw_value FROM k WHERE nb_plus IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_matches(nb_plus, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_plus, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_plus, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus AS DOUBLE) END) AS BIGINT) END) IS NULL
UNION ALL
SELECT line_no, 'nb_plus_cd' AS column_name, nb_plus_cd AS raw_value FROM k WHERE nb_plus_cd IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_matches(nb_plus_cd, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus_cd AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_plus_cd, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus_cd AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_plus_cd, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus_cd AS DOUBLE) END) AS BIGINT) END) IS NULL
UNION ALL
SELECT line_no, 'nb_pls' AS column_name, nb_pls AS raw_value FROM k WHERE nb_pls IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_matches(nb_pls, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_pls AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_pls, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_pls AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_pls, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_pls AS DOUBLE) END) AS BIGINT) END) IS NULL
UNION ALL
SELECT line_no, 'arrondissement', right(code_postal, 2) FROM k WHERE (CASE WHEN regexp_matches(right(code_postal, 2), '^[0-9]{2}$') THEN CAST(right(code_postal, 2) AS INTEGER) END) IS NULL
