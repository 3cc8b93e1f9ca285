-- Complete staff rate lines from row 10: name A, level B, numeric rate C.
WITH r AS (
  SELECT workbook_id, row_no,
         max(CASE WHEN col_no = 1 THEN text END) AS a,
         max(CASE WHEN col_no = 2 THEN text END) AS b,
         max(CASE WHEN col_no = 3 THEN num END) AS c_num
  FROM workbook_cells WHERE sheet = 'Rates' AND row_no >= 10
  GROUP BY workbook_id, row_no
)
SELECT workbook_id, row_no, a AS name, b AS level, CAST(c_num AS DECIMAL(18,6)) AS rate
FROM r WHERE a IS NOT NULL AND b IS NOT NULL AND c_num IS NOT NULL
