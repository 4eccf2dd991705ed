-- One review line per account.
WITH a AS (
  SELECT DISTINCT * FROM login_attempts
), w AS (
  SELECT lower(rtrim(Email, ' ')) AS en, Password AS pw, min(NaesbUserKey) AS k
  FROM ledger_users
  WHERE length(lower(rtrim(Email, ' '))) > 0 AND length(Password) > 0
  GROUP BY 1, 2
), wu AS (
  SELECT w.en, w.pw, u.NaesbUserKey, u.Name, u.Email FROM w JOIN ledger_users u ON u.NaesbUserKey = w.k
), m AS (
  SELECT a.attempt_id, a.ts, a.email, lower(rtrim(a.email, ' ')) AS email_norm,
         wu.NaesbUserKey AS k, wu.Name AS nm, wu.Email AS em,
         coalesce(length(lower(rtrim(a.email, ' '))) > 0 AND length(a.password) > 0
                  AND wu.NaesbUserKey IS NOT NULL AND wu.Name IS NOT NULL, false) AS ok
  FROM a LEFT JOIN wu ON wu.en = lower(rtrim(a.email, ' ')) AND wu.pw = a.password
)
, per_org AS (SELECT NaesbUserKey, UsKey, bool_or(coalesce(Inactive = false, false)) AS active
              FROM user_grants GROUP BY 1, 2)
, per_user AS (SELECT NaesbUserKey, sum(CASE WHEN active THEN 1 ELSE 0 END) AS a,
                      sum(CASE WHEN active THEN 0 ELSE 1 END) AS i FROM per_org GROUP BY 1)
, logins AS (SELECT k, count(*) AS n, max(ts) AS last_at FROM m WHERE ok GROUP BY 1)
SELECT u.NaesbUserKey, coalesce(p.a, 0) AS n_active_orgs, coalesce(p.i, 0) AS n_inactive_orgs,
       u.IsAdmin AS stored_admin, coalesce(l.n, 0) AS n_logins, l.last_at AS last_login_at
FROM ledger_users u LEFT JOIN per_user p ON p.NaesbUserKey = u.NaesbUserKey
LEFT JOIN logins l ON l.k = u.NaesbUserKey
