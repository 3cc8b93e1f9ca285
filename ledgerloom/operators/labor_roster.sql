-- Staff columns F up to the column before the first '-' in row 8 (within A..Z).
WITH lab AS (SELECT DISTINCT * FROM workbook_cells WHERE sheet = 'Labor Hours and Deliverables'),
ends AS (
  SELECT workbook_id, min(col_no) AS end_col FROM lab
  WHERE row_no = 8 AND col_no BETWEEN 1 AND 26 AND text = '-' GROUP BY workbook_id
), cols AS (
  SELECT workbook_id, unnest(range(6, end_col)) AS col_no FROM ends
), head AS (
  SELECT workbook_id, col_no,
         max(CASE WHEN row_no = 7 THEN text END) AS company,
         max(CASE WHEN row_no = 8 THEN text END) AS staff,
         max(CASE WHEN row_no = 9 THEN num END) AS rate_num
  FROM lab WHERE row_no BETWEEN 7 AND 9 GROUP BY workbook_id, col_no
)
SELECT c.workbook_id, c.col_no, h.company, h.staff, CAST(h.rate_num AS DECIMAL(18,6)) AS rate
FROM cols c LEFT JOIN head h USING (workbook_id, col_no)
