-- Exact names sharing a trimmed, lower-cased form with another exact name.
WITH n AS (
  SELECT name, count(*) AS rows,
         lower(regexp_replace(name, '^[\s\x{0b}\x{85}\p{Z}]+|[\s\x{0b}\x{85}\p{Z}]+$', '', 'g')) AS normalized
  FROM staff_rate_log GROUP BY name
), g AS (SELECT normalized, count(*) AS variants FROM n GROUP BY normalized HAVING count(*) >= 2)
SELECT n.name, n.normalized, g.variants, n.rows FROM n JOIN g USING (normalized)
