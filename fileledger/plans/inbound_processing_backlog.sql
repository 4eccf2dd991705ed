-- Unprocessed inbound files per organisation, by age at the latest receipt time.
WITH i AS (SELECT DISTINCT * FROM inbound_files), m AS (SELECT max(ReceivedAt) AS as_of FROM inbound_files)
, a AS (SELECT UsKey, Processed, epoch_us(m.as_of) - epoch_us(ReceivedAt) AS age FROM i, m
        WHERE ReceivedAt <= m.as_of AND coalesce(Processed, false) = false)
SELECT UsKey,
       count(*) FILTER (WHERE Processed = false AND age < 86400e6) AS n_lt_1d,
       count(*) FILTER (WHERE Processed = false AND age >= 86400e6 AND age < 7 * 86400e6) AS n_1_7d,
       count(*) FILTER (WHERE Processed = false AND age >= 7 * 86400e6 AND age < 30 * 86400e6) AS n_7_30d,
       count(*) FILTER (WHERE Processed = false AND age >= 30 * 86400e6) AS n_ge_30d,
       count(*) FILTER (WHERE Processed IS NULL) AS n_unknown
FROM a GROUP BY 1
