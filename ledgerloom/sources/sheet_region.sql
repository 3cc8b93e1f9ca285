-- The travel sheet's A, B, D and U from row 23, as text.
SELECT workbook_id, row_no,
       max(CASE WHEN col_no = 1 THEN text END) AS c1,
       max(CASE WHEN col_no = 2 THEN text END) AS c2,
       max(CASE WHEN col_no = 4 THEN text END) AS c3,
       max(CASE WHEN col_no = 21 THEN text END) AS c4
FROM workbook_cells WHERE sheet = 'Travel' AND row_no >= 23 AND col_no IN (1, 2, 4, 21)
GROUP BY workbook_id, row_no
