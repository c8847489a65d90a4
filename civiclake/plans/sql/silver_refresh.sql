-- Rows written per job by the main silver refresh.
SELECT 'sales_clean' AS job, (SELECT count(*) FROM (WITH st AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM dvf_mutations
)
SELECT id_mutation, CAST(try_strptime(date_mutation, '%Y-%m-%d') AS DATE) AS date_mutation, nature_mutation,
  (CASE WHEN regexp_matches(replace(replace(valeur_fonciere, ',', '.'), ' ', ''), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(replace(replace(valeur_fonciere, ',', '.'), ' ', '') AS DOUBLE) END) AS valeur_fonciere, code_postal, type_local,
  (CASE WHEN regexp_matches(replace(replace(surface_reelle_bati, ',', '.'), ' ', ''), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(replace(replace(surface_reelle_bati, ',', '.'), ' ', '') AS DOUBLE) END) AS surface_reelle_bati,
  (CASE WHEN regexp_matches(replace(replace(nombre_pieces_principales, ',', '.'), ' ', ''), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(replace(replace(nombre_pieces_principales, ',', '.'), ' ', '') AS DOUBLE) END) AS nombre_pieces_principales,
  longitude, latitude, CAST(year(CAST(try_strptime(date_mutation, '%Y-%m-%d') AS DATE)) AS INTEGER) AS annee,
  right(code_postal, 2) AS arrondissement
FROM st
WHERE coalesce(regexp_matches(code_postal, '^750(0[1-9]|1[0-9]|20)'), false) AND nature_mutation IN ('Vente', 'Vente en l''état futur d''achèvement') AND type_local IN ('Appartement', 'Maison')
  AND valeur_fonciere IS DISTINCT FROM 'valeur_fonciere')) AS rows
UNION ALL
SELECT 'housing_programmes' AS job, (SELECT count(*) FROM (WITH ht AS (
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
)
SELECT id_programme, annee, arrondissement, code_postal, adresse, ville, bailleur, mode_realisation,
  nb_total, nb_plai, nb_plus, nb_plus_cd, nb_pls
FROM wide)) AS rows
UNION ALL
SELECT 'schools_middle' AS job, (SELECT count(*) FROM (WITH t AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM colleges
),
d AS (SELECT DISTINCT libelle, arr_libelle, arr_insee FROM t),
n AS (
  SELECT *, TRY_CAST(coalesce(NULLIF(regexp_extract(arr_insee, '751(\d{2})', 1), ''),
                              NULLIF(regexp_extract(arr_libelle, '(\d{1,2})', 1), '')) AS INTEGER) AS arr_num
  FROM d
)
SELECT arr_num, arr_insee, arr_libelle, libelle AS nom_etablissement FROM n WHERE arr_num BETWEEN 1 AND 20)) AS rows
UNION ALL
SELECT 'schools_elementary' AS job, (SELECT count(*) FROM (WITH t AS (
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
SELECT arr_num, arr_insee, arr_libelle, libelle AS nom_etablissement FROM n WHERE arr_num BETWEEN 1 AND 20)) AS rows
UNION ALL
SELECT 'schools_nursery' AS job, (SELECT count(*) FROM (WITH t AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM ecoles_maternelles
),
d AS (SELECT DISTINCT libelle, arr_libelle, arr_insee FROM t),
n AS (
  SELECT *, TRY_CAST(coalesce(NULLIF(regexp_extract(arr_insee, '751(\d{2})', 1), ''),
                              NULLIF(regexp_extract(arr_libelle, '(\d{1,2})', 1), '')) AS INTEGER) AS arr_num
  FROM d
)
SELECT arr_num, arr_insee, arr_libelle, libelle AS nom_etablissement FROM n WHERE arr_num BETWEEN 1 AND 20)) AS rows
UNION ALL
SELECT 'green_spaces' AS job, (SELECT count(*) FROM (WITH gt AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM espaces_verts
),
firsts AS (
  SELECT * FROM gt
  QUALIFY row_number() OVER (PARTITION BY nsq_espace_vert ORDER BY line_no) = 1
),
g AS (
  SELECT nsq_espace_vert AS id_espace_vert, nom_ev AS nom_espace_vert, type_ev AS type_espace_vert,
    regexp_extract(adresse_codepostal, '(\d{5})', 1) AS cp, surface_totale_reelle, geo_point_2d
  FROM firsts
),
green AS (
  SELECT id_espace_vert, nom_espace_vert, type_espace_vert, cp AS code_postal,
    CASE WHEN starts_with(cp, '75') THEN TRY_CAST(right(cp, 2) AS INTEGER) END AS arr_num,
    surface_totale_reelle, geo_point_2d
  FROM g WHERE cp <> '' AND starts_with(cp, '75') AND TRY_CAST(right(cp, 2) AS INTEGER) BETWEEN 1 AND 20
)
SELECT id_espace_vert, nom_espace_vert, type_espace_vert, code_postal, arr_num FROM green)) AS rows
