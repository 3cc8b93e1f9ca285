-- Stored rate rows whose company, class or rate sheet reference fails.
SELECT staff_id, name, 'company' AS reference FROM staff_rate_log s
WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE c.company_id = s.company_id)
UNION ALL
SELECT staff_id, s.name, 'class' FROM staff_rate_log s JOIN companies c USING (company_id)
WHERE NOT EXISTS (SELECT 1 FROM company_classes cc WHERE cc.class_id = c.class_id)
UNION ALL
SELECT staff_id, name, 'file' FROM staff_rate_log s
WHERE NOT EXISTS (SELECT 1 FROM file_register f WHERE f.file_id = s.file_id)
