-- Share of sent files that were escalated, per partner.
WITH o AS (SELECT DISTINCT * FROM outbound_files)
SELECT ThemKey, count(*) AS n_sent, count(*) FILTER (WHERE Escalated) AS n_escalated,
       count(*) FILTER (WHERE Escalated) / count(*) AS escalation_rate
FROM o WHERE Attempt1At IS NOT NULL OR Attempt2At IS NOT NULL OR Attempt3At IS NOT NULL
GROUP BY 1
