-- Stored rate rows carrying their name's greatest effective date.
SELECT s.* FROM staff_rate_log s
WHERE s.effective_date = (SELECT max(t.effective_date) FROM staff_rate_log t WHERE t.name = s.name)
