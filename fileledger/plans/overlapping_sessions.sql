-- Per login name, the most sessions [iat, iat + 3600] containing one second and
-- the first such second (the maximum is reached at some session start).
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
, s AS (SELECT email_norm, CAST(floor(epoch(ts)) AS BIGINT) AS iat FROM m WHERE ok)
, c AS (
  SELECT s1.email_norm, s1.iat AS t, count(*) AS n
  FROM (SELECT DISTINCT email_norm, iat FROM s) s1
  JOIN s s2 ON s2.email_norm = s1.email_norm AND s2.iat <= s1.iat AND s1.iat <= s2.iat + 3600
  GROUP BY 1, 2
), best AS (SELECT email_norm, max(n) AS mx FROM c GROUP BY 1)
SELECT b.email_norm, (SELECT count(*) FROM s WHERE s.email_norm = b.email_norm) AS n_sessions,
       b.mx AS max_concurrent, make_timestamp(min(c.t) * 1000000) AS max_at
FROM best b JOIN c ON c.email_norm = b.email_norm AND c.n = b.mx
GROUP BY b.email_norm, b.mx
