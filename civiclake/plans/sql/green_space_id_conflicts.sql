-- Identifiers whose lines disagree, and whether keep-first keeps them.
WITH gt AS (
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
lines AS (SELECT DISTINCT ON (line_no) * FROM gt),
per AS (
  SELECT nsq_espace_vert, count(DISTINCT line_no) AS lines,
    count(DISTINCT (nom_ev, type_ev, categorie, adresse_codepostal)) AS versions,
    min(line_no) AS first_line_no
  FROM lines WHERE nsq_espace_vert IS NOT NULL GROUP BY nsq_espace_vert
)
SELECT p.nsq_espace_vert, p.lines, p.versions, p.first_line_no,
  p.nsq_espace_vert IN (SELECT id_espace_vert FROM green WHERE id_espace_vert IS NOT NULL) AS first_passes
FROM per p WHERE p.versions >= 2
