-- The twenty streets with the most register lines (exact counts, name breaks ties).
WITH l AS (SELECT DISTINCT ON (line_no) * FROM dvf_mutations),
k AS (SELECT * FROM l WHERE NOT (id_mutation IS NULL AND date_mutation IS NULL AND numero_disposition IS NULL AND nature_mutation IS NULL AND valeur_fonciere IS NULL AND adresse_numero IS NULL AND adresse_nom_voie IS NULL AND code_postal IS NULL AND code_commune IS NULL AND nom_commune IS NULL AND id_parcelle IS NULL AND nombre_lots IS NULL AND type_local IS NULL AND surface_reelle_bati IS NULL AND nombre_pieces_principales IS NULL AND surface_terrain IS NULL AND longitude IS NULL AND latitude IS NULL) AND NOT (id_mutation IS NOT DISTINCT FROM 'id_mutation' AND date_mutation IS NOT DISTINCT FROM 'date_mutation' AND numero_disposition IS NOT DISTINCT FROM 'numero_disposition' AND nature_mutation IS NOT DISTINCT FROM 'nature_mutation' AND valeur_fonciere IS NOT DISTINCT FROM 'valeur_fonciere' AND adresse_numero IS NOT DISTINCT FROM 'adresse_numero' AND adresse_nom_voie IS NOT DISTINCT FROM 'adresse_nom_voie' AND code_postal IS NOT DISTINCT FROM 'code_postal' AND code_commune IS NOT DISTINCT FROM 'code_commune' AND nom_commune IS NOT DISTINCT FROM 'nom_commune' AND id_parcelle IS NOT DISTINCT FROM 'id_parcelle' AND nombre_lots IS NOT DISTINCT FROM 'nombre_lots' AND type_local IS NOT DISTINCT FROM 'type_local' AND surface_reelle_bati IS NOT DISTINCT FROM 'surface_reelle_bati' AND nombre_pieces_principales IS NOT DISTINCT FROM 'nombre_pieces_principales' AND surface_terrain IS NOT DISTINCT FROM 'surface_terrain' AND longitude IS NOT DISTINCT FROM 'longitude' AND latitude IS NOT DISTINCT FROM 'latitude'))
SELECT adresse_nom_voie, count(*) AS lines_approx FROM (
  SELECT CASE WHEN adresse_nom_voie IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE adresse_nom_voie END AS adresse_nom_voie FROM k)
WHERE adresse_nom_voie IS NOT NULL
GROUP BY 1 ORDER BY lines_approx DESC, adresse_nom_voie LIMIT 20
