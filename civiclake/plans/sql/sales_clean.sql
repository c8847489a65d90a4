-- Paris residential sales, typed, without outlier bounds.
WITH st AS (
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
  AND valeur_fonciere IS DISTINCT FROM 'valeur_fonciere'
