-- Accounts with active grants and no successful login in the 90 days before
-- the latest attempt.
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
, last AS (SELECT k, max(ts) AS last_login_at FROM m WHERE ok GROUP BY 1)
, g AS (SELECT NaesbUserKey, count(DISTINCT UsKey) AS n_active_orgs FROM user_grants
        WHERE Inactive = false GROUP BY 1)
SELECT u.NaesbUserKey, u.Email, last.last_login_at, g.n_active_orgs
FROM ledger_users u JOIN g ON g.NaesbUserKey = u.NaesbUserKey
LEFT JOIN last ON last.k = u.NaesbUserKey
WHERE last.last_login_at IS NULL
   OR last.last_login_at < (SELECT max(ts) FROM login_attempts) - INTERVAL 90 DAY
