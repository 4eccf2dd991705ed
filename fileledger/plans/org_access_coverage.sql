-- Listable files and active users per organisation and direction.
WITH k AS (
  SELECT DISTINCT 'inbound' AS direction, InboundFileKey AS file_key, UsKey, ThemKey FROM inbound_files
  UNION ALL SELECT DISTINCT 'outbound', OutboundFileKey, UsKey, ThemKey FROM outbound_files
)
, o AS (SELECT DISTINCT UsKey, d.direction FROM us_orgs, (VALUES ('inbound'), ('outbound')) d(direction))
, n AS (SELECT UsKey, direction, count(*) AS n_files FROM k
        WHERE ThemKey IN (SELECT ThemKey FROM them_partners) GROUP BY 1, 2)
, g AS (SELECT UsKey, count(*) AS n_active_grants, count(DISTINCT NaesbUserKey) AS n_active_users
        FROM user_grants WHERE Inactive = false GROUP BY 1)
SELECT o.UsKey, o.direction, coalesce(n.n_files, 0) AS n_files, coalesce(g.n_active_grants, 0) AS n_active_grants,
       coalesce(g.n_active_users, 0) AS n_active_users
FROM o LEFT JOIN n ON n.UsKey = o.UsKey AND n.direction = o.direction LEFT JOIN g ON g.UsKey = o.UsKey
