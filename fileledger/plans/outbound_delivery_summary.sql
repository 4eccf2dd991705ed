-- Monthly delivery counts per organisation and partner.
WITH o AS (SELECT DISTINCT * FROM outbound_files)
SELECT UsKey, ThemKey, CAST(date_trunc('month', CreatedAt) AS DATE) AS month,
       count(*) AS n_files,
       count(*) FILTER (WHERE DoNotSend) AS n_held,
       count(*) FILTER (WHERE Attempt1At IS NOT NULL OR Attempt2At IS NOT NULL OR Attempt3At IS NOT NULL) AS n_attempted,
       count(*) FILTER (WHERE Posted) AS n_posted,
       count(*) FILTER (WHERE Escalated) AS n_escalated,
       count(*) FILTER (WHERE Debug) AS n_debug
FROM o GROUP BY 1, 2, 3
