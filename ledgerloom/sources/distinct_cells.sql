-- Each workbook cell once.
SELECT DISTINCT workbook_id, sheet, row_no, col_no, text, num FROM workbook_cells
