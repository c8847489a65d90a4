-- Paris register lines and sales per year and kind of transaction.
WITH st AS (
  SELECT line_no, landed_at,
    CASE WHEN COLUMNS(* EXCLUDE (line_no, landed_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
         ELSE COLUMNS(* EXCLUDE (line_no, landed_at)) END
  FROM dvf_mutations
),
l AS (SELECT DISTINCT ON (line_no) * FROM st)
SELECT CAST(year(CAST(try_strptime(date_mutation, '%Y-%m-%d') AS DATE)) AS INTEGER) AS annee, nature_mutation, count(*) AS lines,
  count(DISTINCT id_mutation) AS mutations
FROM l WHERE coalesce(regexp_matches(code_postal, '^750(0[1-9]|1[0-9]|20)'), false) AND CAST(try_strptime(date_mutation, '%Y-%m-%d') AS DATE) IS NOT NULL
GROUP BY 1, 2
