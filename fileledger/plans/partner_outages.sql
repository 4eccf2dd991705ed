-- Unbroken series of failed attempts to a partner that belong to three files or more.
WITH files AS (
  SELECT DISTINCT OutboundFileKey, ThemKey, Posted, Attempt1At, Attempt2At, Attempt3At FROM outbound_files
), attempts AS (
  SELECT OutboundFileKey, ThemKey, Attempt1At AS moment, Posted AND Attempt2At IS NULL AND Attempt3At IS NULL AS ok FROM files
  UNION ALL SELECT OutboundFileKey, ThemKey, Attempt2At, Posted AND Attempt3At IS NULL FROM files
  UNION ALL SELECT OutboundFileKey, ThemKey, Attempt3At, Posted FROM files
), numbered AS (
  SELECT *, count(*) FILTER (ok) OVER (PARTITION BY ThemKey ORDER BY moment, NOT ok ROWS UNBOUNDED PRECEDING) AS run
  FROM attempts WHERE moment IS NOT NULL
)
SELECT f.ThemKey, min(f.moment) AS down_from, max(f.moment) AS last_failed_at, any_value(s.moment) AS restored_at,
       count(*) AS n_attempts, count(DISTINCT f.OutboundFileKey) AS n_files
FROM numbered f LEFT JOIN numbered s ON s.ThemKey = f.ThemKey AND s.ok AND s.run = f.run + 1
WHERE NOT f.ok
GROUP BY f.ThemKey, f.run HAVING count(DISTINCT f.OutboundFileKey) >= 3
