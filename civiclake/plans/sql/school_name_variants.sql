-- Names differing only by case or white space within a district and level.
WITH t_middle AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM colleges
),
d_middle AS (SELECT DISTINCT libelle, arr_libelle, arr_insee FROM t_middle),
n_middle AS (
  SELECT 'middle' AS level, *, TRY_CAST(coalesce(NULLIF(regexp_extract(arr_insee, '751(\d{2})', 1), ''),
                              NULLIF(regexp_extract(arr_libelle, '(\d{1,2})', 1), '')) AS INTEGER) AS arr_num
  FROM d_middle
),
t_elementary AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM ecoles_elementaires
),
d_elementary AS (SELECT DISTINCT libelle, arr_libelle, arr_insee FROM t_elementary),
n_elementary AS (
  SELECT 'elementary' AS level, *, TRY_CAST(coalesce(NULLIF(regexp_extract(arr_insee, '751(\d{2})', 1), ''),
                              NULLIF(regexp_extract(arr_libelle, '(\d{1,2})', 1), '')) AS INTEGER) AS arr_num
  FROM d_elementary
),
t_nursery AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM ecoles_maternelles
),
d_nursery AS (SELECT DISTINCT libelle, arr_libelle, arr_insee FROM t_nursery),
n_nursery AS (
  SELECT 'nursery' AS level, *, TRY_CAST(coalesce(NULLIF(regexp_extract(arr_insee, '751(\d{2})', 1), ''),
                              NULLIF(regexp_extract(arr_libelle, '(\d{1,2})', 1), '')) AS INTEGER) AS arr_num
  FROM d_nursery
),
allv AS (
  SELECT level, arr_num, arr_insee, arr_libelle, libelle AS nom_etablissement FROM n_middle WHERE arr_num BETWEEN 1 AND 20
  UNION ALL
  SELECT level, arr_num, arr_insee, arr_libelle, libelle AS nom_etablissement FROM n_elementary WHERE arr_num BETWEEN 1 AND 20
  UNION ALL
  SELECT level, arr_num, arr_insee, arr_libelle, libelle AS nom_etablissement FROM n_nursery WHERE arr_num BETWEEN 1 AND 20
),
nn AS (
  SELECT *, lower(trim(regexp_replace(nom_etablissement, '\s+', ' ', 'g'))) AS norm_name
  FROM allv WHERE nom_etablissement IS NOT NULL
)
SELECT level, arr_num, norm_name, count(DISTINCT nom_etablissement) AS variants, count(*) AS rows
FROM nn GROUP BY level, arr_num, norm_name HAVING count(DISTINCT nom_etablissement) >= 2
