"""Reference SQL (DuckDB) for the labor pricing steps, over a view ``workbook_cells``.

Written as set operations over the whole sheet, independently of the DataFrame code, so
tests can compare the two.
"""

_LABOR_CTES = """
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
         max(CASE WHEN col_no = 5 THEN num END) AS e_num
  FROM lab WHERE row_no >= 7 GROUP BY workbook_id, row_no
), items AS (
  SELECT r.workbook_id, r.row_no
  FROM r JOIN bounds b USING (workbook_id)
  WHERE b.end_col IS NOT NULL AND b.dot_row IS NOT NULL AND r.row_no < b.dot_row - 3
    AND r.b IS NOT NULL AND r.b_num IS NOT NULL AND (r.e_num IS NULL OR r.e_num <> 0)
), cols AS (
  SELECT workbook_id, unnest(range(6, end_col)) AS col_no FROM bounds WHERE end_col IS NOT NULL
), head AS (
  SELECT workbook_id, col_no,
         max(CASE WHEN row_no = 7 THEN text END) AS company,
         max(CASE WHEN row_no = 8 THEN text END) AS staff,
         max(CASE WHEN row_no = 9 THEN num END) AS rate_num
  FROM lab WHERE row_no BETWEEN 7 AND 9 GROUP BY workbook_id, col_no
), roster AS (
  SELECT c.workbook_id, c.col_no, h.company, h.staff, CAST(h.rate_num AS DECIMAL(18,6)) AS rate
  FROM cols c LEFT JOIN head h USING (workbook_id, col_no)
), hours AS (
  SELECT l.workbook_id, l.row_no, l.col_no, ro.staff, ro.company,
         CAST(l.num AS DECIMAL(12,4)) AS hours, ro.rate
  FROM lab l JOIN items i USING (workbook_id, row_no) JOIN roster ro USING (workbook_id, col_no)
  WHERE l.num IS NOT NULL
)
"""

# Long-form hours per work row and staff column.
LABOR_STAFF_HOURS_SQL = _LABOR_CTES + """
SELECT workbook_id, row_no, col_no, staff, company, hours FROM hours
"""

# Hours priced at the column's rate.
LABOR_STAFF_COST_SQL = _LABOR_CTES + """
SELECT workbook_id, row_no, col_no, staff, company, hours, rate,
       CAST(hours * rate AS DECIMAL(31,10)) AS cost
FROM hours WHERE rate IS NOT NULL
"""

# Priced labor summed per work row and company text.
LABOR_COMPANY_COST_SQL = _LABOR_CTES + """
SELECT workbook_id, row_no, company, CAST(sum(hours * rate) AS DECIMAL(38,10)) AS cost
FROM hours WHERE rate IS NOT NULL AND company IS NOT NULL
GROUP BY workbook_id, row_no, company
"""

# Nonzero hours in columns without a rate or a company.
UNPRICED_HOURS_SQL = _LABOR_CTES + """
SELECT workbook_id, row_no, col_no, staff, company, hours,
       CASE WHEN rate IS NULL AND company IS NULL THEN 'both'
            WHEN rate IS NULL THEN 'no_rate' ELSE 'no_company' END AS problem
FROM hours WHERE (rate IS NULL OR company IS NULL) AND hours <> 0
"""
