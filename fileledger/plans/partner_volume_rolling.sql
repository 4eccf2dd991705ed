-- Inbound files per partner and active day, and over the trailing seven days.
WITH d AS (
  SELECT ThemKey, CAST(ReceivedAt AS DATE) AS day, count(*) AS n_files
  FROM (SELECT DISTINCT InboundFileKey, ThemKey, ReceivedAt FROM inbound_files) GROUP BY 1, 2
)
SELECT a.ThemKey, a.day, a.n_files, sum(b.n_files) AS n_files_7d
FROM d a JOIN d b ON b.ThemKey IS NOT DISTINCT FROM a.ThemKey
  AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY 1, 2, 3
