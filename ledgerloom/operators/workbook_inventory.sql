-- Each listed upload file classified, with distinct cell and sheet counts.
WITH c AS (SELECT DISTINCT workbook_id, sheet, row_no, col_no FROM workbook_cells),
s AS (
  SELECT workbook_id, count(*) AS cells, count(DISTINCT sheet) AS sheets,
         bool_or(sheet = 'Task Order Setup') AS is_mod, bool_or(sheet = 'Rates') AS is_rate
  FROM c GROUP BY workbook_id
)
SELECT f.workbook_id, f.file_name,
       CASE WHEN s.is_mod THEN 'mod' WHEN s.is_rate THEN 'rate' ELSE 'other' END AS kind,
       coalesce(s.cells, 0) AS cells, coalesce(s.sheets, 0) AS sheets
FROM workbook_files f LEFT JOIN s USING (workbook_id)
