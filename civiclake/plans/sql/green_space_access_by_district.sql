-- Share of located sales with a green space within 300 m, per district and year (all pairs compared).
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
gp AS (
  SELECT id_espace_vert, arr_num,
    (CASE WHEN regexp_matches(regexp_extract(geo_point_2d, '^\s*([-0-9.]+)\s*,\s*([-0-9.]+)\s*$', 2), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_extract(geo_point_2d, '^\s*([-0-9.]+)\s*,\s*([-0-9.]+)\s*$', 2) AS DOUBLE) END) AS glon,
    (CASE WHEN regexp_matches(regexp_extract(geo_point_2d, '^\s*([-0-9.]+)\s*,\s*([-0-9.]+)\s*$', 1), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_extract(geo_point_2d, '^\s*([-0-9.]+)\s*,\s*([-0-9.]+)\s*$', 1) AS DOUBLE) END) AS glat
  FROM green
),
gl AS (SELECT * FROM gp WHERE glon IS NOT NULL AND glat IS NOT NULL),
loc AS (SELECT * FROM en WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND arrondissement IS NOT NULL AND annee IS NOT NULL),
p AS (SELECT DISTINCT id_mutation, longitude, latitude FROM loc),
w AS (
  SELECT p.id_mutation, p.longitude, p.latitude,
    count(*) FILTER (WHERE (2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(gl.glat - p.latitude) / 2), 2) + cos(radians(p.latitude)) * cos(radians(gl.glat)) * pow(sin(radians(gl.glon - p.longitude) / 2), 2))))) <= 300) AS within
  FROM p LEFT JOIN gl ON true GROUP BY 1, 2, 3
)
SELECT loc.arrondissement, loc.annee, count(*) AS sales, count(*) FILTER (WHERE w.within > 0) AS near_green,
  CAST(count(*) FILTER (WHERE w.within > 0) AS DOUBLE) / count(*) AS share_near_green
FROM loc JOIN w ON loc.id_mutation IS NOT DISTINCT FROM w.id_mutation AND loc.longitude = w.longitude AND loc.latitude = w.latitude
GROUP BY 1, 2
