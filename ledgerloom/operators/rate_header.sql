-- Each rate workbook's company (B4 after the first ':') and effective date (B5).
WITH hdr AS (
  SELECT workbook_id,
         max(CASE WHEN row_no = 4 THEN text END) AS b4,
         max(CASE WHEN row_no = 5 THEN text END) AS b5
  FROM workbook_cells
  WHERE sheet = 'Rates' AND col_no = 2 AND row_no IN (4, 5)
  GROUP BY workbook_id
), parts AS (
  SELECT workbook_id,
         CASE WHEN strpos(b4, ':') > 0
              THEN regexp_replace(string_split(b4, ':')[2],
                                  '^[\s\x{0b}\x{85}\p{Z}]+|[\s\x{0b}\x{85}\p{Z}]+$', '', 'g')
         END AS company,
         regexp_extract_all(b5, '[0-9]{2}/[0-9]{2}/[0-9]{2}')[1] AS d
  FROM hdr
)
SELECT workbook_id, company,
       try_strptime(CASE WHEN CAST(substr(d, 7, 2) AS INTEGER) >= 69 THEN '19' ELSE '20' END
                    || substr(d, 7, 2) || '-' || substr(d, 1, 2) || '-' || substr(d, 4, 2),
                    '%Y-%m-%d')::DATE AS effective_date
FROM parts
WHERE company IS NOT NULL AND effective_date IS NOT NULL
