-- Each programme with the last sale at its address up to the end of its financing year.
WITH ht AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM (SELECT * FROM logements_sociaux WHERE id_programme IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id_programme ORDER BY landed_at DESC, line_no DESC) = 1)
),
wide AS (
  SELECT line_no, id_programme, (CASE WHEN (CASE WHEN regexp_matches(annee, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(annee AS DOUBLE) END) = floor((CASE WHEN regexp_matches(annee, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(annee AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(annee, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(annee AS DOUBLE) END) AS INTEGER) END) AS annee, (CASE WHEN regexp_matches(right(code_postal, 2), '^[0-9]{2}$') THEN CAST(right(code_postal, 2) AS INTEGER) END) AS arrondissement,
    code_postal, adresse, ville, bailleur, mode_realisation,
    (CASE WHEN (CASE WHEN regexp_matches(nb_total, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_total AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_total, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_total AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_total, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_total AS DOUBLE) END) AS BIGINT) END) AS nb_total, (CASE WHEN (CASE WHEN regexp_matches(nb_plai, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plai AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_plai, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plai AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_plai, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plai AS DOUBLE) END) AS BIGINT) END) AS nb_plai,
    (CASE WHEN (CASE WHEN regexp_matches(nb_plus, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_plus, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_plus, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus AS DOUBLE) END) AS BIGINT) END) AS nb_plus, (CASE WHEN (CASE WHEN regexp_matches(nb_plus_cd, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus_cd AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_plus_cd, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus_cd AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_plus_cd, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_plus_cd AS DOUBLE) END) AS BIGINT) END) AS nb_plus_cd,
    (CASE WHEN (CASE WHEN regexp_matches(nb_pls, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_pls AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nb_pls, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_pls AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(nb_pls, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(nb_pls AS DOUBLE) END) AS BIGINT) END) AS nb_pls, commentaire, geo_point_2d, landed_at
  FROM ht WHERE coalesce(regexp_matches(code_postal, '^750(0[1-9]|1[0-9]|20)'), false)
),
st AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM dvf_mutations
),
l AS (SELECT DISTINCT ON (line_no) * FROM st),
k AS (SELECT * FROM l WHERE NOT (id_mutation IS NULL AND date_mutation IS NULL AND numero_disposition IS NULL AND nature_mutation IS NULL AND valeur_fonciere IS NULL AND adresse_numero IS NULL AND adresse_nom_voie IS NULL AND code_postal IS NULL AND code_commune IS NULL AND nom_commune IS NULL AND id_parcelle IS NULL AND nombre_lots IS NULL AND type_local IS NULL AND surface_reelle_bati IS NULL AND nombre_pieces_principales IS NULL AND surface_terrain IS NULL AND longitude IS NULL AND latitude IS NULL) AND NOT (id_mutation IS NOT DISTINCT FROM 'id_mutation' AND date_mutation IS NOT DISTINCT FROM 'date_mutation' AND numero_disposition IS NOT DISTINCT FROM 'numero_disposition' AND nature_mutation IS NOT DISTINCT FROM 'nature_mutation' AND valeur_fonciere IS NOT DISTINCT FROM 'valeur_fonciere' AND adresse_numero IS NOT DISTINCT FROM 'adresse_numero' AND adresse_nom_voie IS NOT DISTINCT FROM 'adresse_nom_voie' AND code_postal IS NOT DISTINCT FROM 'code_postal' AND code_commune IS NOT DISTINCT FROM 'code_commune' AND nom_commune IS NOT DISTINCT FROM 'nom_commune' AND id_parcelle IS NOT DISTINCT FROM 'id_parcelle' AND nombre_lots IS NOT DISTINCT FROM 'nombre_lots' AND type_local IS NOT DISTINCT FROM 'type_local' AND surface_reelle_bati IS NOT DISTINCT FROM 'surface_reelle_bati' AND nombre_pieces_principales IS NOT DISTINCT FROM 'nombre_pieces_principales' AND surface_terrain IS NOT DISTINCT FROM 'surface_terrain' AND longitude IS NOT DISTINCT FROM 'longitude' AND latitude IS NOT DISTINCT FROM 'latitude') AND id_mutation IS NOT NULL),
t AS (SELECT id_mutation, line_no, id_parcelle, (CASE WHEN regexp_matches(replace(replace(surface_reelle_bati, ',', '.'), ' ', ''), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(replace(replace(surface_reelle_bati, ',', '.'), ' ', '') AS DOUBLE) END) AS s, (CASE WHEN regexp_matches(replace(replace(valeur_fonciere, ',', '.'), ' ', ''), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(replace(replace(valeur_fonciere, ',', '.'), ' ', '') AS DOUBLE) END) AS v,
        CAST(try_strptime(date_mutation, '%Y-%m-%d') AS DATE) AS d FROM k),
summary AS (SELECT id_mutation, count(*) AS lines, count(DISTINCT id_parcelle) AS parcels, sum(s) AS built_surface,
  CASE WHEN min(v) = max(v) THEN min(v) END AS price, coalesce(min(v) <> max(v), false) AS price_conflict,
  min(d) AS first_date, max(d) AS last_date, coalesce(min(d) <> max(d), false) AS date_conflict
FROM t GROUP BY id_mutation),
addresses AS (
  SELECT DISTINCT id_mutation, CAST(right(code_postal, 2) AS INTEGER) AS arrondissement,
    lower(trim(regexp_replace(adresse_numero || ' ' || adresse_nom_voie, '\s+', ' ', 'g'))) AS address
  FROM k WHERE regexp_matches(code_postal, '^750(0[1-9]|1[0-9]|20)') AND regexp_matches(right(code_postal, 2), '^[0-9]{2}$')
),
sold AS (
  SELECT id_programme, id_mutation, first_date, price
  FROM wide JOIN addresses a ON a.arrondissement = wide.arrondissement
    AND a.address = lower(trim(regexp_replace(adresse, '\s+', ' ', 'g')))
  JOIN summary USING (id_mutation)
  WHERE first_date <= make_date(annee, 12, 31)
  QUALIFY row_number() OVER (PARTITION BY id_programme ORDER BY first_date DESC, id_mutation DESC) = 1
)
SELECT id_programme, annee, nb_total, id_mutation, first_date AS sale_date, price
FROM wide LEFT JOIN sold USING (id_programme)
