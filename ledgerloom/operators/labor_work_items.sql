-- Work rows from row 7 to four rows above the first '.' in C, B numeric, E not 0.
WITH lab AS (SELECT DISTINCT * FROM workbook_cells WHERE sheet = 'Labor Hours and Deliverables'),
bounds AS (
  SELECT workbook_id,
         min(CASE WHEN row_no = 8 AND col_no BETWEEN 1 AND 26 AND text = '-' THEN col_no END) AS end_col,
         min(CASE WHEN col_no = 3 AND row_no >= 7 AND text = '.' THEN row_no END) AS dot_row
  FROM lab GROUP BY workbook_id
), r AS (
  SELECT workbook_id, row_no,
         max(CASE WHEN col_no = 2 THEN text END) AS b,
         max(CASE WHEN col_no = 2 THEN num END) AS b_num,
         max(CASE WHEN col_no = 3 THEN text END) AS c,
         max(CASE WHEN col_no = 4 THEN text END) AS d,
         max(CASE WHEN col_no = 5 THEN num END) AS e_num
  FROM lab WHERE row_no >= 7 GROUP BY workbook_id, row_no
)
SELECT r.workbook_id, r.row_no, CAST(trunc(b_num) AS INTEGER) AS sub_no,
       CASE WHEN b_num = floor(b_num) THEN CAST(CAST(b_num AS BIGINT) AS VARCHAR)
            ELSE CAST(b_num AS VARCHAR) END AS work_no,
       c AS work_name, d AS deliv_name, true AS active
FROM r JOIN bounds b USING (workbook_id)
WHERE b.end_col IS NOT NULL AND b.dot_row IS NOT NULL AND r.row_no < b.dot_row - 3
  AND r.b IS NOT NULL AND r.b_num IS NOT NULL AND (r.e_num IS NULL OR r.e_num <> 0)
