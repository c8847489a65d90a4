-- Distinct Paris schools with a district number in 1-20.
WITH t AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM ecoles_elementaires
),
d AS (SELECT DISTINCT libelle, arr_libelle, arr_insee FROM t),
n AS (
  SELECT *, TRY_CAST(coalesce(NULLIF(regexp_extract(arr_insee, '751(\d{2})', 1), ''),
                              NULLIF(regexp_extract(arr_libelle, '(\d{1,2})', 1), '')) AS INTEGER) AS arr_num
  FROM d
)
SELECT arr_num, arr_insee, arr_libelle, libelle AS nom_etablissement FROM n WHERE arr_num BETWEEN 1 AND 20
