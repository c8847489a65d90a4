-- Rejected sales rows with the first rule each fails.
WITH st AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM dvf_mutations
),
q AS (SELECT *, (CASE WHEN regexp_matches(replace(replace(valeur_fonciere, ',', '.'), ' ', ''), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(replace(replace(valeur_fonciere, ',', '.'), ' ', '') AS DOUBLE) END) AS v, (CASE WHEN regexp_matches(replace(replace(surface_reelle_bati, ',', '.'), ' ', ''), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(replace(replace(surface_reelle_bati, ',', '.'), ' ', '') AS DOUBLE) END) AS s FROM st),
flagged AS (
  SELECT st.line_no,
    CASE WHEN st.id_mutation IS NULL AND st.date_mutation IS NULL AND st.numero_disposition IS NULL
              AND st.nature_mutation IS NULL AND st.valeur_fonciere IS NULL AND st.adresse_numero IS NULL
              AND st.adresse_nom_voie IS NULL AND st.code_postal IS NULL AND st.code_commune IS NULL
              AND st.nom_commune IS NULL AND st.id_parcelle IS NULL AND st.nombre_lots IS NULL
              AND st.type_local IS NULL AND st.surface_reelle_bati IS NULL
              AND st.nombre_pieces_principales IS NULL AND st.surface_terrain IS NULL
              AND st.longitude IS NULL AND st.latitude IS NULL THEN 'blank'
         WHEN st.valeur_fonciere IS NOT DISTINCT FROM 'valeur_fonciere' THEN 'header'
         WHEN NOT coalesce(regexp_matches(st.code_postal, '^750(0[1-9]|1[0-9]|20)'), false) THEN 'postal'
         WHEN NOT coalesce(st.nature_mutation IN ('Vente', 'Vente en l''état futur d''achèvement'), false) THEN 'nature'
         WHEN NOT coalesce(st.type_local IN ('Appartement', 'Maison'), false) THEN 'type'
         WHEN NOT coalesce(st.v / NULLIF(st.s, 0) BETWEEN 500 AND 30000, false) THEN 'unit_price'
         WHEN NOT coalesce(st.s BETWEEN 8 AND 1000, false) THEN 'surface'
    END AS reason
  FROM q AS st
)
SELECT line_no, reason FROM flagged WHERE reason IS NOT NULL
