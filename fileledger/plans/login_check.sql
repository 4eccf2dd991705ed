-- Each distinct attempt matched against the accounts: the smallest matching key
-- wins, and a winner without a Name fails the login.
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
SELECT attempt_id, ts, email, ok AS authenticated,
       CASE WHEN ok THEN k END AS NaesbUserKey, CASE WHEN ok THEN nm END AS Name,
       CASE WHEN ok THEN em END AS Email, CASE WHEN ok THEN false END AS IsAdmin
FROM m
