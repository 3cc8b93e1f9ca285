-- People whose current rows carry at least two companies.
WITH latest AS (SELECT name, max(effective_date) AS d FROM staff_rate_log GROUP BY name),
cur AS (SELECT s.* FROM staff_rate_log s JOIN latest l ON s.name = l.name AND s.effective_date = l.d)
SELECT name, count(DISTINCT company_id) AS companies, max(effective_date) AS effective_date,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM cur GROUP BY name HAVING count(DISTINCT company_id) >= 2
