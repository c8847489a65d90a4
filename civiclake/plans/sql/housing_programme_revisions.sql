-- Fields that changed between successive versions of a programme.
WITH ht AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM logements_sociaux
),
v AS (
  SELECT * FROM ht WHERE id_programme IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_programme, landed_at ORDER BY line_no DESC) = 1
),
p AS (
  SELECT id_programme, lag(landed_at) OVER w AS from_landed_at, landed_at AS to_landed_at, annee, arrondissement, code_postal, adresse, ville, bailleur, mode_realisation, nb_total, nb_plai, nb_plus, nb_plus_cd, nb_pls,
    lag(annee) OVER w AS o_annee,
    lag(arrondissement) OVER w AS o_arrondissement,
    lag(code_postal) OVER w AS o_code_postal,
    lag(adresse) OVER w AS o_adresse,
    lag(ville) OVER w AS o_ville,
    lag(bailleur) OVER w AS o_bailleur,
    lag(mode_realisation) OVER w AS o_mode_realisation,
    lag(nb_total) OVER w AS o_nb_total,
    lag(nb_plai) OVER w AS o_nb_plai,
    lag(nb_plus) OVER w AS o_nb_plus,
    lag(nb_plus_cd) OVER w AS o_nb_plus_cd,
    lag(nb_pls) OVER w AS o_nb_pls
  FROM v WINDOW w AS (PARTITION BY id_programme ORDER BY landed_at)
),
c AS (
  SELECT id_programme, 'annee' AS column_name, from_landed_at, to_landed_at, o_annee AS old_value, annee AS new_value FROM p WHERE o_annee IS DISTINCT FROM annee
  UNION ALL
  SELECT id_programme, 'arrondissement' AS column_name, from_landed_at, to_landed_at, o_arrondissement AS old_value, arrondissement AS new_value FROM p WHERE o_arrondissement IS DISTINCT FROM arrondissement
  UNION ALL
  SELECT id_programme, 'code_postal' AS column_name, from_landed_at, to_landed_at, o_code_postal AS old_value, code_postal AS new_value FROM p WHERE o_code_postal IS DISTINCT FROM code_postal
  UNION ALL
  SELECT id_programme, 'adresse' AS column_name, from_landed_at, to_landed_at, o_adresse AS old_value, adresse AS new_value FROM p WHERE o_adresse IS DISTINCT FROM adresse
  UNION ALL
  SELECT id_programme, 'ville' AS column_name, from_landed_at, to_landed_at, o_ville AS old_value, ville AS new_value FROM p WHERE o_ville IS DISTINCT FROM ville
  UNION ALL
  SELECT id_programme, 'bailleur' AS column_name, from_landed_at, to_landed_at, o_bailleur AS old_value, bailleur AS new_value FROM p WHERE o_bailleur IS DISTINCT FROM bailleur
  UNION ALL
  SELECT id_programme, 'mode_realisation' AS column_name, from_landed_at, to_landed_at, o_mode_realisation AS old_value, mode_realisation AS new_value FROM p WHERE o_mode_realisation IS DISTINCT FROM mode_realisation
  UNION ALL
  SELECT id_programme, 'nb_total' AS column_name, from_landed_at, to_landed_at, o_nb_total AS old_value, nb_total AS new_value FROM p WHERE o_nb_total IS DISTINCT FROM nb_total
  UNION ALL
  SELECT id_programme, 'nb_plai' AS column_name, from_landed_at, to_landed_at, o_nb_plai AS old_value, nb_plai AS new_value FROM p WHERE o_nb_plai IS DISTINCT FROM nb_plai
  UNION ALL
  SELECT id_programme, 'nb_plus' AS column_name, from_landed_at, to_landed_at, o_nb_plus AS old_value, nb_plus AS new_value FROM p WHERE o_nb_plus IS DISTINCT FROM nb_plus
  UNION ALL
  SELECT id_programme, 'nb_plus_cd' AS column_name, from_landed_at, to_landed_at, o_nb_plus_cd AS old_value, nb_plus_cd AS new_value FROM p WHERE o_nb_plus_cd IS DISTINCT FROM nb_plus_cd
  UNION ALL
  SELECT id_programme, 'nb_pls' AS column_name, from_landed_at, to_landed_at, o_nb_pls AS old_value, nb_pls AS new_value FROM p WHERE o_nb_pls IS DISTINCT FROM nb_pls
)
SELECT * FROM c WHERE from_landed_at IS NOT NULL
