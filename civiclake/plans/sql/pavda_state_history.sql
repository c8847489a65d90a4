-- Validity intervals of each point's service state.
WITH l AS (SELECT DISTINCT ON (line_no) * FROM pavda_points WHERE pavda_idt IS NOT NULL),
o AS (
  SELECT pavda_idt, pavda_etat, landed_at, line_no,
    row_number() OVER w AS rn, lag(pavda_etat) OVER w AS prev
  FROM l WINDOW w AS (PARTITION BY pavda_idt ORDER BY landed_at, line_no)
),
s AS (SELECT * FROM o WHERE rn = 1 OR prev IS DISTINCT FROM pavda_etat),
r AS (
  SELECT pavda_idt, pavda_etat, landed_at AS valid_from,
    lead(landed_at) OVER (PARTITION BY pavda_idt ORDER BY landed_at, line_no) AS valid_to, line_no
  FROM s
)
SELECT pavda_idt, pavda_etat, valid_from, valid_to, valid_to IS NULL AS is_current, line_no FROM r
