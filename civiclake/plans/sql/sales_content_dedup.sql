-- One row per group of copies, the earliest line kept.
WITH l AS (SELECT DISTINCT ON (line_no) * FROM dvf_mutations),
g AS (
  SELECT *, row_number() OVER (PARTITION BY id_mutation, date_mutation, numero_disposition, nature_mutation, valeur_fonciere, adresse_numero, adresse_nom_voie, code_postal, code_commune, nom_commune, id_parcelle, nombre_lots, type_local, surface_reelle_bati, nombre_pieces_principales, surface_terrain, longitude, latitude ORDER BY line_no) AS rn,
    count(*) OVER (PARTITION BY id_mutation, date_mutation, numero_disposition, nature_mutation, valeur_fonciere, adresse_numero, adresse_nom_voie, code_postal, code_commune, nom_commune, id_parcelle, nombre_lots, type_local, surface_reelle_bati, nombre_pieces_principales, surface_terrain, longitude, latitude) AS copies
  FROM l
)
SELECT line_no, id_mutation, date_mutation, numero_disposition, nature_mutation, valeur_fonciere, adresse_numero, adresse_nom_voie, code_postal, code_commune, nom_commune, id_parcelle, nombre_lots, type_local, surface_reelle_bati, nombre_pieces_principales, surface_terrain, longitude, latitude, landed_at, copies FROM g WHERE rn = 1
