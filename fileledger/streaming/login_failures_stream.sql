-- Attempts and failures per five-minute window aligned to the epoch.
WITH a AS (SELECT DISTINCT * FROM login_attempts)
, w AS (SELECT lower(rtrim(Email, ' ')) AS en, Password AS pw, min(NaesbUserKey) AS k FROM ledger_users
        WHERE length(lower(rtrim(Email, ' '))) > 0 AND length(Password) > 0 GROUP BY 1, 2)
, wu AS (SELECT w.en, w.pw, u.Name FROM w JOIN ledger_users u ON u.NaesbUserKey = w.k)
, m AS (SELECT a.ts, coalesce(length(lower(rtrim(a.email, ' '))) > 0 AND length(a.password) > 0
                            AND wu.en IS NOT NULL AND wu.Name IS NOT NULL, false) AS ok
        FROM a LEFT JOIN wu ON wu.en = lower(rtrim(a.email, ' ')) AND wu.pw = a.password)
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 300e6) * 300e6 AS BIGINT)) AS window_start,
       count(*) AS n_attempts, count(*) FILTER (WHERE NOT ok) AS n_failed
FROM m GROUP BY 1
