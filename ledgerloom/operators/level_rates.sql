-- The per-level rate table from row 8: level D, numeric rate E.
WITH r AS (
  SELECT workbook_id, row_no,
         max(CASE WHEN col_no = 4 THEN text END) AS d,
         max(CASE WHEN col_no = 5 THEN num END) AS e_num
  FROM workbook_cells WHERE sheet = 'Rates' AND row_no >= 8
  GROUP BY workbook_id, row_no
)
SELECT workbook_id, row_no, d AS level, CAST(e_num AS DECIMAL(18,6)) AS rate
FROM r WHERE d IS NOT NULL AND e_num IS NOT NULL
