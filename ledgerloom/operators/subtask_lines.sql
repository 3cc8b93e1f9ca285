-- Subtasks declared on the setup sheet from row 7: numeric B, name C other than '.'.
WITH c AS (SELECT DISTINCT * FROM workbook_cells WHERE sheet = 'Task Order Setup' AND row_no >= 7),
r AS (
  SELECT workbook_id, row_no,
         max(CASE WHEN col_no = 2 THEN num END) AS b_num,
         max(CASE WHEN col_no = 3 THEN text END) AS c
  FROM c GROUP BY workbook_id, row_no
)
SELECT workbook_id, row_no, CAST(trunc(b_num) AS INTEGER) AS sub_no, c AS name, true AS active
FROM r WHERE b_num IS NOT NULL AND c IS NOT NULL AND c <> '.'
