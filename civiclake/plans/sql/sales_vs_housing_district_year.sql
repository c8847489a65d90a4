-- Residential sales beside funded dwellings per district and year.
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
y AS (SELECT arrondissement, annee, count(*) AS sales, CAST(median(prix_m2) AS DOUBLE) AS median_prix_m2
      FROM en WHERE arrondissement IS NOT NULL AND annee IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(y.arrondissement, agg.arrondissement) AS arrondissement, coalesce(y.annee, agg.annee) AS annee,
  coalesce(y.sales, 0) AS sales, y.median_prix_m2, agg.nb_total, agg.nb_plai
FROM y FULL OUTER JOIN agg ON y.arrondissement = agg.arrondissement AND y.annee = agg.annee
