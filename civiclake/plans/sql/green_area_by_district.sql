-- Green area and count per district.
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
a AS (SELECT arr_num, (CASE WHEN regexp_matches(surface_totale_reelle, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(surface_totale_reelle AS DOUBLE) END) AS area FROM green)
SELECT arr_num, count(*) AS spaces, sum(area) AS area_m2,
  count(*) FILTER (WHERE coalesce(area, 0) = 0) AS unknown_area
FROM a GROUP BY arr_num
