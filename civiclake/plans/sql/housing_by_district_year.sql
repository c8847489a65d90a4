-- Funded dwellings per district and year.
WITH ht AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM logements_sociaux
),
wide AS (
  SELECT line_no, id_programme, (CASE WHEN (CASE WHEN regexp_matches(annee, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(annee AS DOUBLE) END) = floor((CASE WHEN regexp_matches(annee, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(annee AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(annee, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(annee AS DOUBLE) END) AS INTEGER) END) AS annee, (CASE WHEN regexp_matches(right(code_postal, 2), '^[0-9]{2}$') THEN CAST(right(code_postal, 2) AS INTEGER) END) AS arrondissement,
    code_postal, adresse, ville, bailleur, mode_realisation,
    (CASE WHEN (CASE WHEN regexp_matches(nb_total, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_total AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_total, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_total AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_total, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_total AS DOUBLE) END) AS BIGINT) END) AS nb_total, (CASE WHEN (CASE WHEN regexp_matches(nb_plai, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plai AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_plai, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plai AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_plai, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plai AS DOUBLE) END) AS BIGINT) END) AS nb_plai,
    (CASE WHEN (CASE WHEN regexp_matches(nb_plus, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_plus, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_plus, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus AS DOUBLE) END) AS BIGINT) END) AS nb_plus, (CASE WHEN (CASE WHEN regexp_matches(nb_plus_cd, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus_cd AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_plus_cd, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus_cd AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_plus_cd, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus_cd AS DOUBLE) END) AS BIGINT) END) AS nb_plus_cd,
    (CASE WHEN (CASE WHEN regexp_matches(nb_pls, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_pls AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_pls, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_pls AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_pls, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_pls AS DOUBLE) END) AS BIGINT) END) AS nb_pls, commentaire, geo_point_2d, landed_at
  FROM ht WHERE coalesce(regexp_matches(code_postal, '^750(0[1-9]|1[0-9]|20)'), false)
),
agg AS (
  SELECT arrondissement, annee,
    CAST(coalesce(sum(nb_total), 0) AS BIGINT) AS nb_total, CAST(coalesce(sum(nb_plai), 0) AS BIGINT) AS nb_plai,
    CAST(coalesce(sum(nb_plus), 0) AS BIGINT) AS nb_plus, CAST(coalesce(sum(nb_plus_cd), 0) AS BIGINT) AS nb_plus_cd,
    CAST(coalesce(sum(nb_pls), 0) AS BIGINT) AS nb_pls
  FROM wide WHERE arrondissement IS NOT NULL AND annee IS NOT NULL
  GROUP BY arrondissement, annee
)
SELECT * FROM agg ORDER BY annee, arrondissement
