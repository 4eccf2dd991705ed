-- User-organisation pairs granted more than once.
SELECT NaesbUserKey, UsKey, count(*) AS n_rows, count(*) FILTER (WHERE Inactive = false) AS n_active,
       count(*) FILTER (WHERE Inactive = true) AS n_inactive, count(*) FILTER (WHERE Inactive IS NULL) AS n_null,
       count(*) FILTER (WHERE Inactive = false) NOT IN (0, count(*)) AS conflicting
FROM user_grants GROUP BY 1, 2 HAVING count(*) >= 2
