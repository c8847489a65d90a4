-- How coordinates were obtained.
WITH wt AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM pavda_points
),
w0 AS (
  SELECT * FROM wt
  WHERE NOT (pavda_idt IS NULL AND adr IS NULL AND arrdt IS NULL AND code_insee IS NULL AND cquartier IS NULL
             AND pavda_etat IS NULL AND geo_point_2d IS NULL AND geo_shape IS NULL)
),
flag AS (SELECT coalesce(bool_or(regexp_matches(code_insee, '^751(\d{2})$')), false) AS has_insee FROM w0),
w1 AS (
  SELECT w0.*,
    CASE WHEN flag.has_insee THEN TRY_CAST(NULLIF(regexp_extract(code_insee, '^751(\d{2})$', 1), '') AS INTEGER)
         ELSE TRY_CAST(coalesce(NULLIF(regexp_extract(arrdt, '^\s*750([0-9]{2})\s*$', 1), ''),
                                NULLIF(regexp_extract(arrdt, '(\d{1,2})', 1), '')) AS INTEGER) END AS arrondissement,
    (CASE WHEN regexp_matches(regexp_extract(geo_point_2d, '^\s*([-0-9.]+)\s*,\s*([-0-9.]+)\s*$', 2), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_extract(geo_point_2d, '^\s*([-0-9.]+)\s*,\s*([-0-9.]+)\s*$', 2) AS DOUBLE) END) AS plon,
    (CASE WHEN regexp_matches(regexp_extract(geo_point_2d, '^\s*([-0-9.]+)\s*,\s*([-0-9.]+)\s*$', 1), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_extract(geo_point_2d, '^\s*([-0-9.]+)\s*,\s*([-0-9.]+)\s*$', 1) AS DOUBLE) END) AS plat,
    CASE WHEN json_valid(replace(geo_shape, '""', '"'))
         THEN json_extract(replace(geo_shape, '""', '"'), '$.coordinates') END AS xy
  FROM w0, flag
),
w2 AS (
  SELECT *,
    coalesce(json_array_length(xy) >= 2 AND NOT starts_with(CAST(json_extract(xy, '$[0]') AS VARCHAR), '['), false) AS flat
  FROM w1
),
w3 AS (
  SELECT *,
    CASE WHEN flat THEN (CASE WHEN regexp_matches(json_extract_string(xy, '$[0]'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(json_extract_string(xy, '$[0]') AS DOUBLE) END)
         ELSE (CASE WHEN regexp_matches(regexp_extract(geo_shape, '\[([-0-9.]+)\s*,\s*([-0-9.]+)\]', 1), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_extract(geo_shape, '\[([-0-9.]+)\s*,\s*([-0-9.]+)\]', 1) AS DOUBLE) END) END AS slon,
    CASE WHEN flat THEN (CASE WHEN regexp_matches(json_extract_string(xy, '$[1]'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(json_extract_string(xy, '$[1]') AS DOUBLE) END)
         ELSE (CASE WHEN regexp_matches(regexp_extract(geo_shape, '\[([-0-9.]+)\s*,\s*([-0-9.]+)\]', 2), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_extract(geo_shape, '\[([-0-9.]+)\s*,\s*([-0-9.]+)\]', 2) AS DOUBLE) END) END AS slat
  FROM w2
),
waste AS (
  SELECT line_no, pavda_idt AS pavda_id, arrdt AS arrondissement_txt, code_insee, pavda_etat,
    coalesce(NULLIF(plon, 0), slon) AS longitude, coalesce(NULLIF(plat, 0), slat) AS latitude, arrondissement,
    plon, plat, slon, slat
  FROM w3
),
c AS (
  SELECT 'longitude' AS coordinate,
    CASE WHEN longitude IS NULL THEN 'none' WHEN plon IS NOT NULL AND plon <> 0 THEN 'point' ELSE 'shape' END AS source
  FROM waste
  UNION ALL
  SELECT 'latitude',
    CASE WHEN latitude IS NULL THEN 'none' WHEN plat IS NOT NULL AND plat <> 0 THEN 'point' ELSE 'shape' END
  FROM waste
)
SELECT coordinate, source, count(*) AS rows FROM c GROUP BY coordinate, source
