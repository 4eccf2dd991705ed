-- Failed logins with at least five failures of the same address in the ten
-- minutes up to and including their own time (brute-force self-join).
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
, f AS (SELECT attempt_id, email_norm, ts FROM m WHERE NOT ok AND length(email) > 0)
SELECT f1.attempt_id, f1.email_norm, f1.ts, count(*) AS failures_in_window
FROM f f1 JOIN f f2 ON f2.email_norm = f1.email_norm
  AND f2.ts > f1.ts - INTERVAL 10 MINUTE AND f2.ts <= f1.ts
GROUP BY 1, 2, 3
HAVING count(*) >= 5
