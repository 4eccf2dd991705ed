-- Header and trailer checks of each inbound payload.
WITH f AS (SELECT DISTINCT InboundFileKey, Plaintext FROM inbound_files)
, l AS (SELECT InboundFileKey,
               list_filter(list_transform(string_split(Plaintext, chr(10)), lambda x: regexp_replace(x, '\r$', '')),
                           lambda x: length(x) > 0) AS lines FROM f)
, c AS (SELECT InboundFileKey, lines,
               CAST(len(list_filter(lines, lambda x: starts_with(x, 'LIN|'))) AS INT) AS n_lin,
               CASE WHEN len(lines) > 0 AND starts_with(lines[-1], 'TRL|')
                    THEN TRY_CAST(string_split(lines[-1], '|')[2] AS INT) END AS trailer_count FROM l)
SELECT InboundFileKey, n_lin, trailer_count,
       CASE WHEN len(lines) = 0 THEN 'empty' WHEN NOT starts_with(lines[1], 'HDR|') THEN 'no_header'
            WHEN trailer_count IS NULL THEN 'no_trailer' WHEN trailer_count <> n_lin THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM c
