-- Each mod workbook's header from C1, C2, C3 of its setup sheet.
WITH hdr AS (
  SELECT workbook_id,
         max(CASE WHEN row_no = 1 THEN text END) AS c1,
         max(CASE WHEN row_no = 2 THEN text END) AS c2,
         max(CASE WHEN row_no = 3 THEN text END) AS c3
  FROM workbook_cells
  WHERE sheet = 'Task Order Setup' AND col_no = 3 AND row_no BETWEEN 1 AND 3
  GROUP BY workbook_id
), parts AS (
  SELECT workbook_id,
         regexp_extract_all(c1, '[0-9]+') AS runs,
         CASE WHEN regexp_matches(right(c2, 3), '^[0-9]{3}$') THEN right(c2, 3) END AS proj_no,
         CASE WHEN strpos(c1, ':') > 0
              THEN regexp_replace(string_split(c1, ':')[2],
                                  '^[\s\x{0b}\x{85}\p{Z}]+|[\s\x{0b}\x{85}\p{Z}]+$', '', 'g')
         END AS name,
         regexp_extract_all(c3, '[0-9]{2}/[0-9]{2}/[0-9]{2}') AS ds
  FROM hdr
), dated AS (
  SELECT *, list_transform(ds, lambda d: try_strptime(
             CASE WHEN CAST(substr(d, 7, 2) AS INTEGER) >= 69 THEN '19' ELSE '20' END
             || substr(d, 7, 2) || '-' || substr(d, 1, 2) || '-' || substr(d, 4, 2),
             '%Y-%m-%d')::DATE) AS dates
  FROM parts
)
SELECT workbook_id, runs[1] AS task_no, runs[2] AS event_no, proj_no, name,
       dates[1] AS start_date, dates[2] AS end_date, true AS active,
       'MOD' || runs[2] || '_' || proj_no || '-' || runs[1] AS stored_file_name
FROM dated
WHERE len(runs) >= 2 AND proj_no IS NOT NULL AND name IS NOT NULL
  AND dates[1] IS NOT NULL AND dates[2] IS NOT NULL
