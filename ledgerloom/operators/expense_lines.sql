-- Complete expense lines from row 19: A (a number, or a text that is one), B, D and G present.
WITH r AS (
  SELECT workbook_id, row_no,
         max(CASE WHEN col_no = 1 THEN text END) AS a,
         max(CASE WHEN col_no = 2 THEN text END) AS b,
         max(CASE WHEN col_no = 4 THEN text END) AS d,
         max(CASE WHEN col_no = 7 THEN text END) AS u,
         max(CASE WHEN col_no = 7 THEN num END) AS u_num
  FROM workbook_cells WHERE sheet = 'Expenses' AND row_no >= 19
  GROUP BY workbook_id, row_no
)
SELECT workbook_id, row_no, a AS expense_no, b AS company, d AS name,
       CAST(u_num AS DECIMAL(38,10)) AS cost, CAST(trunc(TRY_CAST(a AS DOUBLE)) AS INTEGER) AS sub_no
FROM r WHERE a IS NOT NULL AND b IS NOT NULL AND d IS NOT NULL AND u IS NOT NULL
  AND regexp_full_match(a, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
