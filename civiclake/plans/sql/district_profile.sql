-- One profile row per district 1-20.
WITH st AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM dvf_mutations
),
typed AS (
  SELECT line_no, landed_at, id_parcelle, id_mutation, nature_mutation, code_postal, type_local,
    CAST(try_strptime(date_mutation, '%Y-%m-%d') AS DATE) AS d,
    (CASE WHEN regexp_matches(replace(replace(valeur_fonciere, ',', '.'), ' ', ''), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(replace(replace(valeur_fonciere, ',', '.'), ' ', '') AS DOUBLE) END) AS v,
    (CASE WHEN regexp_matches(replace(replace(surface_reelle_bati, ',', '.'), ' ', ''), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(replace(replace(surface_reelle_bati, ',', '.'), ' ', '') AS DOUBLE) END) AS s,
    (CASE WHEN regexp_matches(replace(replace(nombre_pieces_principales, ',', '.'), ' ', ''), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(replace(replace(nombre_pieces_principales, ',', '.'), ' ', '') AS DOUBLE) END) AS r,
    (CASE WHEN regexp_matches(longitude, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(longitude AS DOUBLE) END) AS lon,
    (CASE WHEN regexp_matches(latitude, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(latitude AS DOUBLE) END) AS lat
  FROM st
),
en AS (
  SELECT line_no, landed_at, id_parcelle, id_mutation, d AS date_mutation, CAST(year(d) AS INTEGER) AS annee,
    (CASE WHEN regexp_matches(right(code_postal, 2), '^[0-9]{2}$') THEN CAST(right(code_postal, 2) AS INTEGER) END) AS arrondissement, code_postal, type_local, CASE WHEN r > -1 AND r <= 1 THEN 'T1' WHEN r > 1 AND r <= 2 THEN 'T2' WHEN r > 2 AND r <= 3 THEN 'T3' WHEN r > 3 AND r <= 4 THEN 'T4' WHEN r > 4 AND r <= 100 THEN 'T5+' END AS typologie,
    s AS surface_reelle_bati, r AS nombre_pieces_principales, v AS valeur_fonciere,
    v / NULLIF(s, 0) AS prix_m2, lon AS longitude, lat AS latitude
  FROM typed
  WHERE coalesce(regexp_matches(code_postal, '^750(0[1-9]|1[0-9]|20)'), false) AND nature_mutation IN ('Vente', 'Vente en l''état futur d''achèvement') AND type_local IN ('Appartement', 'Maison')
    AND coalesce(v / NULLIF(s, 0) BETWEEN 500 AND 30000, false) AND coalesce(s BETWEEN 8 AND 1000, false)
),
ht AS (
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
),
wt AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM pavda_points
),
w0 AS (
  SELECT * FROM wt
  WHERE NOT (pavda_idt IS NULL AND adr IS NULL AND arrdt IS NULL AND code_insee IS NULL AND cquartier IS NULL
             AND pavda_etat IS NULL AND geo_point_2d IS NULL AND geo_shape IS NULL)
),
flag AS (SELECT coalesce(bool_or(regexp_matches(code_insee, '^751(\d{2})$')), false) AS has_insee FROM w0),
w1 AS (
  SELECT w0.*,
    CASE WHEN flag.has_insee THEN TRY_CAST(NULLIF(regexp_extract(code_insee, '^751(\d{2})$', 1), '') AS INTEGER)
         ELSE TRY_CAST(coalesce(NULLIF(regexp_extract(arrdt, '^\s*750([0-9]{2})\s*$', 1), ''),
                                NULLIF(regexp_extract(arrdt, '(\d{1,2})', 1), '')) AS INTEGER) END AS arrondissement,
    (CASE WHEN regexp_matches(regexp_extract(geo_point_2d, '^\s*([-0-9.]+)\s*,\s*([-0-9.]+)\s*$', 2), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_extract(geo_point_2d, '^\s*([-0-9.]+)\s*,\s*([-0-9.]+)\s*$', 2) AS DOUBLE) END) AS plon,
    (CASE WHEN regexp_matches(regexp_extract(geo_point_2d, '^\s*([-0-9.]+)\s*,\s*([-0-9.]+)\s*$', 1), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_extract(geo_point_2d, '^\s*([-0-9.]+)\s*,\s*([-0-9.]+)\s*$', 1) AS DOUBLE) END) AS plat,
    CASE WHEN json_valid(replace(geo_shape, '""', '"'))
         THEN json_extract(replace(geo_shape, '""', '"'), '$.coordinates') END AS xy
  FROM w0, flag
),
w2 AS (
  SELECT *,
    coalesce(json_array_length(xy) >= 2 AND NOT starts_with(CAST(json_extract(xy, '$[0]') AS VARCHAR), '['), false) AS flat
  FROM w1
),
w3 AS (
  SELECT *,
    CASE WHEN flat THEN (CASE WHEN regexp_matches(json_extract_string(xy, '$[0]'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(json_extract_string(xy, '$[0]') AS DOUBLE) END)
         ELSE (CASE WHEN regexp_matches(regexp_extract(geo_shape, '\[([-0-9.]+)\s*,\s*([-0-9.]+)\]', 1), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_extract(geo_shape, '\[([-0-9.]+)\s*,\s*([-0-9.]+)\]', 1) AS DOUBLE) END) END AS slon,
    CASE WHEN flat THEN (CASE WHEN regexp_matches(json_extract_string(xy, '$[1]'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(json_extract_string(xy, '$[1]') AS DOUBLE) END)
         ELSE (CASE WHEN regexp_matches(regexp_extract(geo_shape, '\[([-0-9.]+)\s*,\s*([-0-9.]+)\]', 2), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_extract(geo_shape, '\[([-0-9.]+)\s*,\s*([-0-9.]+)\]', 2) AS DOUBLE) END) END AS slat
  FROM w2
),
waste AS (
  SELECT line_no, pavda_idt AS pavda_id, arrdt AS arrondissement_txt, code_insee, pavda_etat,
    coalesce(NULLIF(plon, 0), slon) AS longitude, coalesce(NULLIF(plat, 0), slat) AS latitude, arrondissement,
    plon, plat, slon, slat
  FROM w3
),
gt AS (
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
),
t_middle AS (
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
ds AS (SELECT CAST(range AS INTEGER) AS arrondissement FROM range(1, 21))
SELECT ds.arrondissement,
  (SELECT count(*) FROM en WHERE en.arrondissement = ds.arrondissement) AS sales,
  (SELECT CAST(median(prix_m2) AS DOUBLE) FROM en WHERE en.arrondissement = ds.arrondissement) AS median_prix_m2,
  CAST((SELECT coalesce(sum(nb_total), 0) FROM agg WHERE agg.arrondissement = ds.arrondissement) AS BIGINT) AS dwellings,
  (SELECT count(*) FROM n_middle WHERE arr_num = ds.arrondissement) AS middle_schools,
  (SELECT count(*) FROM n_elementary WHERE arr_num = ds.arrondissement) AS elementary_schools,
  (SELECT count(*) FROM n_nursery WHERE arr_num = ds.arrondissement) AS nursery_schools,
  (SELECT count(*) FROM green WHERE arr_num = ds.arrondissement) AS green_spaces,
  (SELECT count(DISTINCT pavda_id) FROM waste WHERE waste.arrondissement = ds.arrondissement) AS waste_points
FROM ds
