-- Current row of every drop-off point.
SELECT * FROM pavda_points WHERE pavda_idt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pavda_idt ORDER BY landed_at DESC, line_no DESC) = 1
