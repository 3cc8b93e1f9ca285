-- The rate sheet considering only rows effective on or before 2022-01-01.
WITH s0 AS (SELECT * FROM staff_rate_log WHERE effective_date <= DATE '2022-01-01'),
latest AS (SELECT name, max(effective_date) AS effective_date FROM s0 GROUP BY name)
SELECT s.name AS staff_name, s.level AS professional_level, c.name AS company, s.rate,
       cc.abrv AS company_class, f.file_name AS rate_sheet
FROM latest l
JOIN s0 s ON s.name = l.name AND s.effective_date = l.effective_date
JOIN companies c ON s.company_id = c.company_id
JOIN company_classes cc ON c.class_id = cc.class_id
JOIN file_register f ON s.file_id = f.file_id
