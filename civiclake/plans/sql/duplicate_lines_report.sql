-- Redelivered lines, repeated content, blank and header lines per table.
  SELECT 'dvf_mutations' AS table_name,
    (SELECT count(*) FROM dvf_mutations) AS rows,
    (SELECT count(DISTINCT line_no) FROM dvf_mutations) AS lines,
    (SELECT count(*) FROM dvf_mutations) - (SELECT count(DISTINCT line_no) FROM dvf_mutations) AS redelivered,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM dvf_mutations) WHERE NOT (id_mutation IS NULL AND date_mutation IS NULL AND numero_disposition IS NULL AND nature_mutation IS NULL AND valeur_fonciere IS NULL AND adresse_numero IS NULL AND adresse_nom_voie IS NULL AND code_postal IS NULL AND code_commune IS NULL AND nom_commune IS NULL AND id_parcelle IS NULL AND nombre_lots IS NULL AND type_local IS NULL AND surface_reelle_bati IS NULL AND nombre_pieces_principales IS NULL AND surface_terrain IS NULL AND longitude IS NULL AND latitude IS NULL) AND NOT (id_mutation IS NOT DISTINCT FROM 'id_mutation' AND date_mutation IS NOT DISTINCT FROM 'date_mutation' AND numero_disposition IS NOT DISTINCT FROM 'numero_disposition' AND nature_mutation IS NOT DISTINCT FROM 'nature_mutation' AND valeur_fonciere IS NOT DISTINCT FROM 'valeur_fonciere' AND adresse_numero IS NOT DISTINCT FROM 'adresse_numero' AND adresse_nom_voie IS NOT DISTINCT FROM 'adresse_nom_voie' AND code_postal IS NOT DISTINCT FROM 'code_postal' AND code_commune IS NOT DISTINCT FROM 'code_commune' AND nom_commune IS NOT DISTINCT FROM 'nom_commune' AND id_parcelle IS NOT DISTINCT FROM 'id_parcelle' AND nombre_lots IS NOT DISTINCT FROM 'nombre_lots' AND type_local IS NOT DISTINCT FROM 'type_local' AND surface_reelle_bati IS NOT DISTINCT FROM 'surface_reelle_bati' AND nombre_pieces_principales IS NOT DISTINCT FROM 'nombre_pieces_principales' AND surface_terrain IS NOT DISTINCT FROM 'surface_terrain' AND longitude IS NOT DISTINCT FROM 'longitude' AND latitude IS NOT DISTINCT FROM 'latitude'))
      - (SELECT count(*) FROM (SELECT DISTINCT id_mutation, date_mutation, numero_disposition, nature_mutation, valeur_fonciere, adresse_numero, adresse_nom_voie, code_postal, code_commune, nom_commune, id_parcelle, nombre_lots, type_local, surface_reelle_bati, nombre_pieces_principales, surface_terrain, longitude, latitude FROM (SELECT DISTINCT ON (line_no) * FROM dvf_mutations) WHERE NOT (id_mutation IS NULL AND date_mutation IS NULL AND numero_disposition IS NULL AND nature_mutation IS NULL AND valeur_fonciere IS NULL AND adresse_numero IS NULL AND adresse_nom_voie IS NULL AND code_postal IS NULL AND code_commune IS NULL AND nom_commune IS NULL AND id_parcelle IS NULL AND nombre_lots IS NULL AND type_local IS NULL AND surface_reelle_bati IS NULL AND nombre_pieces_principales IS NULL AND surface_terrain IS NULL AND longitude IS NULL AND latitude IS NULL) AND NOT (id_mutation IS NOT DISTINCT FROM 'id_mutation' AND date_mutation IS NOT DISTINCT FROM 'date_mutation' AND numero_disposition IS NOT DISTINCT FROM 'numero_disposition' AND nature_mutation IS NOT DISTINCT FROM 'nature_mutation' AND valeur_fonciere IS NOT DISTINCT FROM 'valeur_fonciere' AND adresse_numero IS NOT DISTINCT FROM 'adresse_numero' AND adresse_nom_voie IS NOT DISTINCT FROM 'adresse_nom_voie' AND code_postal IS NOT DISTINCT FROM 'code_postal' AND code_commune IS NOT DISTINCT FROM 'code_commune' AND nom_commune IS NOT DISTINCT FROM 'nom_commune' AND id_parcelle IS NOT DISTINCT FROM 'id_parcelle' AND nombre_lots IS NOT DISTINCT FROM 'nombre_lots' AND type_local IS NOT DISTINCT FROM 'type_local' AND surface_reelle_bati IS NOT DISTINCT FROM 'surface_reelle_bati' AND nombre_pieces_principales IS NOT DISTINCT FROM 'nombre_pieces_principales' AND surface_terrain IS NOT DISTINCT FROM 'surface_terrain' AND longitude IS NOT DISTINCT FROM 'longitude' AND latitude IS NOT DISTINCT FROM 'latitude')))
      AS content_repeats,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM dvf_mutations) WHERE id_mutation IS NULL AND date_mutation IS NULL AND numero_disposition IS NULL AND nature_mutation IS NULL AND valeur_fonciere IS NULL AND adresse_numero IS NULL AND adresse_nom_voie IS NULL AND code_postal IS NULL AND code_commune IS NULL AND nom_commune IS NULL AND id_parcelle IS NULL AND nombre_lots IS NULL AND type_local IS NULL AND surface_reelle_bati IS NULL AND nombre_pieces_principales IS NULL AND surface_terrain IS NULL AND longitude IS NULL AND latitude IS NULL) AS blank_lines,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM dvf_mutations) WHERE id_mutation IS NOT DISTINCT FROM 'id_mutation' AND date_mutation IS NOT DISTINCT FROM 'date_mutation' AND numero_disposition IS NOT DISTINCT FROM 'numero_disposition' AND nature_mutation IS NOT DISTINCT FROM 'nature_mutation' AND valeur_fonciere IS NOT DISTINCT FROM 'valeur_fonciere' AND adresse_numero IS NOT DISTINCT FROM 'adresse_numero' AND adresse_nom_voie IS NOT DISTINCT FROM 'adresse_nom_voie' AND code_postal IS NOT DISTINCT FROM 'code_postal' AND code_commune IS NOT DISTINCT FROM 'code_commune' AND nom_commune IS NOT DISTINCT FROM 'nom_commune' AND id_parcelle IS NOT DISTINCT FROM 'id_parcelle' AND nombre_lots IS NOT DISTINCT FROM 'nombre_lots' AND type_local IS NOT DISTINCT FROM 'type_local' AND surface_reelle_bati IS NOT DISTINCT FROM 'surface_reelle_bati' AND nombre_pieces_principales IS NOT DISTINCT FROM 'nombre_pieces_principales' AND surface_terrain IS NOT DISTINCT FROM 'surface_terrain' AND longitude IS NOT DISTINCT FROM 'longitude' AND latitude IS NOT DISTINCT FROM 'latitude') AS header_lines
UNION ALL
  SELECT 'logements_sociaux' AS table_name,
    (SELECT count(*) FROM logements_sociaux) AS rows,
    (SELECT count(DISTINCT line_no) FROM logements_sociaux) AS lines,
    (SELECT count(*) FROM logements_sociaux) - (SELECT count(DISTINCT line_no) FROM logements_sociaux) AS redelivered,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM logements_sociaux) WHERE NOT (id_programme IS NULL AND annee IS NULL AND arrondissement IS NULL AND code_postal IS NULL AND adresse IS NULL AND ville IS NULL AND bailleur IS NULL AND mode_realisation IS NULL AND nb_total IS NULL AND nb_plai IS NULL AND nb_plus IS NULL AND nb_plus_cd IS NULL AND nb_pls IS NULL AND commentaire IS NULL AND geo_point_2d IS NULL) AND NOT (id_programme IS NOT DISTINCT FROM 'id_programme' AND annee IS NOT DISTINCT FROM 'annee' AND arrondissement IS NOT DISTINCT FROM 'arrondissement' AND code_postal IS NOT DISTINCT FROM 'code_postal' AND adresse IS NOT DISTINCT FROM 'adresse' AND ville IS NOT DISTINCT FROM 'ville' AND bailleur IS NOT DISTINCT FROM 'bailleur' AND mode_realisation IS NOT DISTINCT FROM 'mode_realisation' AND nb_total IS NOT DISTINCT FROM 'nb_total' AND nb_plai IS NOT DISTINCT FROM 'nb_plai' AND nb_plus IS NOT DISTINCT FROM 'nb_plus' AND nb_plus_cd IS NOT DISTINCT FROM 'nb_plus_cd' AND nb_pls IS NOT DISTINCT FROM 'nb_pls' AND commentaire IS NOT DISTINCT FROM 'commentaire' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d'))
      - (SELECT count(*) FROM (SELECT DISTINCT id_programme, annee, arrondissement, code_postal, adresse, ville, bailleur, mode_realisation, nb_total, nb_plai, nb_plus, nb_plus_cd, nb_pls, commentaire, geo_point_2d FROM (SELECT DISTINCT ON (line_no) * FROM logements_sociaux) WHERE NOT (id_programme IS NULL AND annee IS NULL AND arrondissement IS NULL AND code_postal IS NULL AND adresse IS NULL AND ville IS NULL AND bailleur IS NULL AND mode_realisation IS NULL AND nb_total IS NULL AND nb_plai IS NULL AND nb_plus IS NULL AND nb_plus_cd IS NULL AND nb_pls IS NULL AND commentaire IS NULL AND geo_point_2d IS NULL) AND NOT (id_programme IS NOT DISTINCT FROM 'id_programme' AND annee IS NOT DISTINCT FROM 'annee' AND arrondissement IS NOT DISTINCT FROM 'arrondissement' AND code_postal IS NOT DISTINCT FROM 'code_postal' AND adresse IS NOT DISTINCT FROM 'adresse' AND ville IS NOT DISTINCT FROM 'ville' AND bailleur IS NOT DISTINCT FROM 'bailleur' AND mode_realisation IS NOT DISTINCT FROM 'mode_realisation' AND nb_total IS NOT DISTINCT FROM 'nb_total' AND nb_plai IS NOT DISTINCT FROM 'nb_plai' AND nb_plus IS NOT DISTINCT FROM 'nb_plus' AND nb_plus_cd IS NOT DISTINCT FROM 'nb_plus_cd' AND nb_pls IS NOT DISTINCT FROM 'nb_pls' AND commentaire IS NOT DISTINCT FROM 'commentaire' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d')))
      AS content_repeats,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM logements_sociaux) WHERE id_programme IS NULL AND annee IS NULL AND arrondissement IS NULL AND code_postal IS NULL AND adresse IS NULL AND ville IS NULL AND bailleur IS NULL AND mode_realisation IS NULL AND nb_total IS NULL AND nb_plai IS NULL AND nb_plus IS NULL AND nb_plus_cd IS NULL AND nb_pls IS NULL AND commentaire IS NULL AND geo_point_2d IS NULL) AS blank_lines,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM logements_sociaux) WHERE id_programme IS NOT DISTINCT FROM 'id_programme' AND annee IS NOT DISTINCT FROM 'annee' AND arrondissement IS NOT DISTINCT FROM 'arrondissement' AND code_postal IS NOT DISTINCT FROM 'code_postal' AND adresse IS NOT DISTINCT FROM 'adresse' AND ville IS NOT DISTINCT FROM 'ville' AND bailleur IS NOT DISTINCT FROM 'bailleur' AND mode_realisation IS NOT DISTINCT FROM 'mode_realisation' AND nb_total IS NOT DISTINCT FROM 'nb_total' AND nb_plai IS NOT DISTINCT FROM 'nb_plai' AND nb_plus IS NOT DISTINCT FROM 'nb_plus' AND nb_plus_cd IS NOT DISTINCT FROM 'nb_plus_cd' AND nb_pls IS NOT DISTINCT FROM 'nb_pls' AND commentaire IS NOT DISTINCT FROM 'commentaire' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d') AS header_lines
UNION ALL
  SELECT 'colleges' AS table_name,
    (SELECT count(*) FROM colleges) AS rows,
    (SELECT count(DISTINCT line_no) FROM colleges) AS lines,
    (SELECT count(*) FROM colleges) - (SELECT count(DISTINCT line_no) FROM colleges) AS redelivered,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM colleges) WHERE NOT (annee_scol IS NULL AND libelle IS NULL AND adresse IS NULL AND arr_libelle IS NULL AND arr_insee IS NULL AND geo_point_2d IS NULL) AND NOT (annee_scol IS NOT DISTINCT FROM 'annee_scol' AND libelle IS NOT DISTINCT FROM 'libelle' AND adresse IS NOT DISTINCT FROM 'adresse' AND arr_libelle IS NOT DISTINCT FROM 'arr_libelle' AND arr_insee IS NOT DISTINCT FROM 'arr_insee' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d'))
      - (SELECT count(*) FROM (SELECT DISTINCT annee_scol, libelle, adresse, arr_libelle, arr_insee, geo_point_2d FROM (SELECT DISTINCT ON (line_no) * FROM colleges) WHERE NOT (annee_scol IS NULL AND libelle IS NULL AND adresse IS NULL AND arr_libelle IS NULL AND arr_insee IS NULL AND geo_point_2d IS NULL) AND NOT (annee_scol IS NOT DISTINCT FROM 'annee_scol' AND libelle IS NOT DISTINCT FROM 'libelle' AND adresse IS NOT DISTINCT FROM 'adresse' AND arr_libelle IS NOT DISTINCT FROM 'arr_libelle' AND arr_insee IS NOT DISTINCT FROM 'arr_insee' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d')))
      AS content_repeats,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM colleges) WHERE annee_scol IS NULL AND libelle IS NULL AND adresse IS NULL AND arr_libelle IS NULL AND arr_insee IS NULL AND geo_point_2d IS NULL) AS blank_lines,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM colleges) WHERE annee_scol IS NOT DISTINCT FROM 'annee_scol' AND libelle IS NOT DISTINCT FROM 'libelle' AND adresse IS NOT DISTINCT FROM 'adresse' AND arr_libelle IS NOT DISTINCT FROM 'arr_libelle' AND arr_insee IS NOT DISTINCT FROM 'arr_insee' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d') AS header_lines
UNION ALL
  SELECT 'ecoles_elementaires' AS table_name,
    (SELECT count(*) FROM ecoles_elementaires) AS rows,
    (SELECT count(DISTINCT line_no) FROM ecoles_elementaires) AS lines,
    (SELECT count(*) FROM ecoles_elementaires) - (SELECT count(DISTINCT line_no) FROM ecoles_elementaires) AS redelivered,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM ecoles_elementaires) WHERE NOT (annee_scol IS NULL AND libelle IS NULL AND adresse IS NULL AND arr_libelle IS NULL AND arr_insee IS NULL AND geo_point_2d IS NULL) AND NOT (annee_scol IS NOT DISTINCT FROM 'annee_scol' AND libelle IS NOT DISTINCT FROM 'libelle' AND adresse IS NOT DISTINCT FROM 'adresse' AND arr_libelle IS NOT DISTINCT FROM 'arr_libelle' AND arr_insee IS NOT DISTINCT FROM 'arr_insee' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d'))
      - (SELECT count(*) FROM (SELECT DISTINCT annee_scol, libelle, adresse, arr_libelle, arr_insee, geo_point_2d FROM (SELECT DISTINCT ON (line_no) * FROM ecoles_elementaires) WHERE NOT (annee_scol IS NULL AND libelle IS NULL AND adresse IS NULL AND arr_libelle IS NULL AND arr_insee IS NULL AND geo_point_2d IS NULL) AND NOT (annee_scol IS NOT DISTINCT FROM 'annee_scol' AND libelle IS NOT DISTINCT FROM 'libelle' AND adresse IS NOT DISTINCT FROM 'adresse' AND arr_libelle IS NOT DISTINCT FROM 'arr_libelle' AND arr_insee IS NOT DISTINCT FROM 'arr_insee' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d')))
      AS content_repeats,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM ecoles_elementaires) WHERE annee_scol IS NULL AND libelle IS NULL AND adresse IS NULL AND arr_libelle IS NULL AND arr_insee IS NULL AND geo_point_2d IS NULL) AS blank_lines,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM ecoles_elementaires) WHERE annee_scol IS NOT DISTINCT FROM 'annee_scol' AND libelle IS NOT DISTINCT FROM 'libelle' AND adresse IS NOT DISTINCT FROM 'adresse' AND arr_libelle IS NOT DISTINCT FROM 'arr_libelle' AND arr_insee IS NOT DISTINCT FROM 'arr_insee' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d') AS header_lines
UNION ALL
  SELECT 'ecoles_maternelles' AS table_name,
    (SELECT count(*) FROM ecoles_maternelles) AS rows,
    (SELECT count(DISTINCT line_no) FROM ecoles_maternelles) AS lines,
    (SELECT count(*) FROM ecoles_maternelles) - (SELECT count(DISTINCT line_no) FROM ecoles_maternelles) AS redelivered,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM ecoles_maternelles) WHERE NOT (annee_scol IS NULL AND libelle IS NULL AND adresse IS NULL AND arr_libelle IS NULL AND arr_insee IS NULL AND geo_point_2d IS NULL) AND NOT (annee_scol IS NOT DISTINCT FROM 'annee_scol' AND libelle IS NOT DISTINCT FROM 'libelle' AND adresse IS NOT DISTINCT FROM 'adresse' AND arr_libelle IS NOT DISTINCT FROM 'arr_libelle' AND arr_insee IS NOT DISTINCT FROM 'arr_insee' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d'))
      - (SELECT count(*) FROM (SELECT DISTINCT annee_scol, libelle, adresse, arr_libelle, arr_insee, geo_point_2d FROM (SELECT DISTINCT ON (line_no) * FROM ecoles_maternelles) WHERE NOT (annee_scol IS NULL AND libelle IS NULL AND adresse IS NULL AND arr_libelle IS NULL AND arr_insee IS NULL AND geo_point_2d IS NULL) AND NOT (annee_scol IS NOT DISTINCT FROM 'annee_scol' AND libelle IS NOT DISTINCT FROM 'libelle' AND adresse IS NOT DISTINCT FROM 'adresse' AND arr_libelle IS NOT DISTINCT FROM 'arr_libelle' AND arr_insee IS NOT DISTINCT FROM 'arr_insee' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d')))
      AS content_repeats,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM ecoles_maternelles) WHERE annee_scol IS NULL AND libelle IS NULL AND adresse IS NULL AND arr_libelle IS NULL AND arr_insee IS NULL AND geo_point_2d IS NULL) AS blank_lines,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM ecoles_maternelles) WHERE annee_scol IS NOT DISTINCT FROM 'annee_scol' AND libelle IS NOT DISTINCT FROM 'libelle' AND adresse IS NOT DISTINCT FROM 'adresse' AND arr_libelle IS NOT DISTINCT FROM 'arr_libelle' AND arr_insee IS NOT DISTINCT FROM 'arr_insee' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d') AS header_lines
UNION ALL
  SELECT 'espaces_verts' AS table_name,
    (SELECT count(*) FROM espaces_verts) AS rows,
    (SELECT count(DISTINCT line_no) FROM espaces_verts) AS lines,
    (SELECT count(*) FROM espaces_verts) - (SELECT count(DISTINCT line_no) FROM espaces_verts) AS redelivered,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM espaces_verts) WHERE NOT (nsq_espace_vert IS NULL AND nom_ev IS NULL AND type_ev IS NULL AND categorie IS NULL AND adresse_numero IS NULL AND adresse_libellevoie IS NULL AND adresse_codepostal IS NULL AND surface_totale_reelle IS NULL AND geo_point_2d IS NULL) AND NOT (nsq_espace_vert IS NOT DISTINCT FROM 'nsq_espace_vert' AND nom_ev IS NOT DISTINCT FROM 'nom_ev' AND type_ev IS NOT DISTINCT FROM 'type_ev' AND categorie IS NOT DISTINCT FROM 'categorie' AND adresse_numero IS NOT DISTINCT FROM 'adresse_numero' AND adresse_libellevoie IS NOT DISTINCT FROM 'adresse_libellevoie' AND adresse_codepostal IS NOT DISTINCT FROM 'adresse_codepostal' AND surface_totale_reelle IS NOT DISTINCT FROM 'surface_totale_reelle' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d'))
      - (SELECT count(*) FROM (SELECT DISTINCT nsq_espace_vert, nom_ev, type_ev, categorie, adresse_numero, adresse_libellevoie, adresse_codepostal, surface_totale_reelle, geo_point_2d FROM (SELECT DISTINCT ON (line_no) * FROM espaces_verts) WHERE NOT (nsq_espace_vert IS NULL AND nom_ev IS NULL AND type_ev IS NULL AND categorie IS NULL AND adresse_numero IS NULL AND adresse_libellevoie IS NULL AND adresse_codepostal IS NULL AND surface_totale_reelle IS NULL AND geo_point_2d IS NULL) AND NOT (nsq_espace_vert IS NOT DISTINCT FROM 'nsq_espace_vert' AND nom_ev IS NOT DISTINCT FROM 'nom_ev' AND type_ev IS NOT DISTINCT FROM 'type_ev' AND categorie IS NOT DISTINCT FROM 'categorie' AND adresse_numero IS NOT DISTINCT FROM 'adresse_numero' AND adresse_libellevoie IS NOT DISTINCT FROM 'adresse_libellevoie' AND adresse_codepostal IS NOT DISTINCT FROM 'adresse_codepostal' AND surface_totale_reelle IS NOT DISTINCT FROM 'surface_totale_reelle' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d')))
      AS content_repeats,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM espaces_verts) WHERE nsq_espace_vert IS NULL AND nom_ev IS NULL AND type_ev IS NULL AND categorie IS NULL AND adresse_numero IS NULL AND adresse_libellevoie IS NULL AND adresse_codepostal IS NULL AND surface_totale_reelle IS NULL AND geo_point_2d IS NULL) AS blank_lines,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM espaces_verts) WHERE nsq_espace_vert IS NOT DISTINCT FROM 'nsq_espace_vert' AND nom_ev IS NOT DISTINCT FROM 'nom_ev' AND type_ev IS NOT DISTINCT FROM 'type_ev' AND categorie IS NOT DISTINCT FROM 'categorie' AND adresse_numero IS NOT DISTINCT FROM 'adresse_numero' AND adresse_libellevoie IS NOT DISTINCT FROM 'adresse_libellevoie' AND adresse_codepostal IS NOT DISTINCT FROM 'adresse_codepostal' AND surface_totale_reelle IS NOT DISTINCT FROM 'surface_totale_reelle' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d') AS header_lines
UNION ALL
  SELECT 'pavda_points' AS table_name,
    (SELECT count(*) FROM pavda_points) AS rows,
    (SELECT count(DISTINCT line_no) FROM pavda_points) AS lines,
    (SELECT count(*) FROM pavda_points) - (SELECT count(DISTINCT line_no) FROM pavda_points) AS redelivered,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM pavda_points) WHERE NOT (pavda_idt IS NULL AND adr IS NULL AND arrdt IS NULL AND code_insee IS NULL AND cquartier IS NULL AND pavda_etat IS NULL AND geo_point_2d IS NULL AND geo_shape IS NULL) AND NOT (pavda_idt IS NOT DISTINCT FROM 'pavda_idt' AND adr IS NOT DISTINCT FROM 'adr' AND arrdt IS NOT DISTINCT FROM 'arrdt' AND code_insee IS NOT DISTINCT FROM 'code_insee' AND cquartier IS NOT DISTINCT FROM 'cquartier' AND pavda_etat IS NOT DISTINCT FROM 'pavda_etat' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d' AND geo_shape IS NOT DISTINCT FROM 'geo_shape'))
      - (SELECT count(*) FROM (SELECT DISTINCT pavda_idt, adr, arrdt, code_insee, cquartier, pavda_etat, geo_point_2d, geo_shape FROM (SELECT DISTINCT ON (line_no) * FROM pavda_points) WHERE NOT (pavda_idt IS NULL AND adr IS NULL AND arrdt IS NULL AND code_insee IS NULL AND cquartier IS NULL AND pavda_etat IS NULL AND geo_point_2d IS NULL AND geo_shape IS NULL) AND NOT (pavda_idt IS NOT DISTINCT FROM 'pavda_idt' AND adr IS NOT DISTINCT FROM 'adr' AND arrdt IS NOT DISTINCT FROM 'arrdt' AND code_insee IS NOT DISTINCT FROM 'code_insee' AND cquartier IS NOT DISTINCT FROM 'cquartier' AND pavda_etat IS NOT DISTINCT FROM 'pavda_etat' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d' AND geo_shape IS NOT DISTINCT FROM 'geo_shape')))
      AS content_repeats,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM pavda_points) WHERE pavda_idt IS NULL AND adr IS NULL AND arrdt IS NULL AND code_insee IS NULL AND cquartier IS NULL AND pavda_etat IS NULL AND geo_point_2d IS NULL AND geo_shape IS NULL) AS blank_lines,
    (SELECT count(*) FROM (SELECT DISTINCT ON (line_no) * FROM pavda_points) WHERE pavda_idt IS NOT DISTINCT FROM 'pavda_idt' AND adr IS NOT DISTINCT FROM 'adr' AND arrdt IS NOT DISTINCT FROM 'arrdt' AND code_insee IS NOT DISTINCT FROM 'code_insee' AND cquartier IS NOT DISTINCT FROM 'cquartier' AND pavda_etat IS NOT DISTINCT FROM 'pavda_etat' AND geo_point_2d IS NOT DISTINCT FROM 'geo_point_2d' AND geo_shape IS NOT DISTINCT FROM 'geo_shape') AS header_lines
