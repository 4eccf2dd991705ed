-- Payload header parties against the ledger's codes, per direction and partner.
WITH i AS (SELECT DISTINCT InboundFileKey, ThemKey, ThemCommonCode AS s, UsCommonCode AS r, Plaintext FROM inbound_files)
, o AS (SELECT DISTINCT OutboundFileKey, ThemKey, UsCommonCode AS s, ThemCommonCode AS r, Plaintext FROM outbound_files)
, f AS (SELECT 'inbound' AS direction, ThemKey, s, r, Plaintext FROM i
        UNION ALL SELECT 'outbound', ThemKey, s, r, Plaintext FROM o)
, l AS (SELECT *, list_filter(list_transform(string_split(Plaintext, chr(10)), lambda x: regexp_replace(x, '\r$', '')),
                              lambda x: length(x) > 0)[1] AS first FROM f)
, h AS (SELECT *, CASE WHEN starts_with(first, 'HDR|') THEN string_split(first, '|') END AS head FROM l)
SELECT direction, ThemKey, count(*) AS n_files, count(head) AS n_with_header,
       count(*) FILTER (WHERE head IS NOT NULL AND NOT coalesce(head[3] = s, false)) AS n_sender_mismatch,
       count(*) FILTER (WHERE head IS NOT NULL AND NOT coalesce(head[4] = r, false)) AS n_receiver_mismatch
FROM h GROUP BY 1, 2
