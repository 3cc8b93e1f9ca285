-- Staff lines priced above the greatest rate of their level in the same workbook.
WITH sr AS (
  SELECT workbook_id, row_no, max(CASE WHEN col_no = 1 THEN text END) AS name,
         max(CASE WHEN col_no = 2 THEN text END) AS level,
         CAST(max(CASE WHEN col_no = 3 THEN num END) AS DECIMAL(18,6)) AS rate
  FROM workbook_cells WHERE sheet = 'Rates' AND row_no >= 10 GROUP BY workbook_id, row_no
), lr AS (
  SELECT workbook_id, row_no, max(CASE WHEN col_no = 4 THEN text END) AS level,
         CAST(max(CASE WHEN col_no = 5 THEN num END) AS DECIMAL(18,6)) AS rate
  FROM workbook_cells WHERE sheet = 'Rates' AND row_no >= 8 GROUP BY workbook_id, row_no
), caps AS (
  SELECT workbook_id, level, max(rate) AS level_rate FROM lr
  WHERE level IS NOT NULL AND rate IS NOT NULL GROUP BY workbook_id, level
)
SELECT sr.workbook_id, sr.row_no, sr.name, sr.level, sr.rate, caps.level_rate,
       CAST(sr.rate - caps.level_rate AS DECIMAL(19,6)) AS excess
FROM sr JOIN caps ON sr.workbook_id = caps.workbook_id AND sr.level = caps.level
WHERE sr.name IS NOT NULL AND sr.rate IS NOT NULL AND sr.rate > caps.level_rate
