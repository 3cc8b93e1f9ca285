-- Rate changes per exact name and company over distinct effective dates.
WITH d AS (
  SELECT name, company_id, effective_date, max(rate) AS rate
  FROM staff_rate_log GROUP BY name, company_id, effective_date
), w AS (
  SELECT *, lag(effective_date) OVER (PARTITION BY name, company_id ORDER BY effective_date) AS prev_date,
            lag(rate) OVER (PARTITION BY name, company_id ORDER BY effective_date) AS prev_rate
  FROM d
)
SELECT name, company_id, effective_date, prev_date, rate, prev_rate,
       CAST(rate - prev_rate AS DECIMAL(19,6)) AS change,
       CASE WHEN prev_rate <> 0 THEN CAST(rate - prev_rate AS DOUBLE) / CAST(prev_rate AS DOUBLE) END AS pct
FROM w WHERE prev_date IS NOT NULL
