-- Daily login outcomes, with attempts whose address matches no account.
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
, known AS (SELECT DISTINCT lower(rtrim(Email, ' ')) AS en FROM ledger_users WHERE Email IS NOT NULL)
SELECT CAST(ts AS DATE) AS day, count(*) AS n_attempts,
       sum(CASE WHEN ok THEN 1 ELSE 0 END) AS n_success,
       sum(CASE WHEN ok THEN 0 ELSE 1 END) AS n_failed,
       sum(CASE WHEN known.en IS NULL THEN 1 ELSE 0 END) AS n_unknown_email,
       sum(CASE WHEN ok THEN 0 ELSE 1 END) / count(*) AS failure_rate
FROM m LEFT JOIN known ON known.en = m.email_norm
GROUP BY 1
