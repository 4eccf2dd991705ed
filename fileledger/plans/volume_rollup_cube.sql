-- File counts at four roll-up levels.
WITH f AS (
  SELECT DISTINCT 'inbound' AS direction, InboundFileKey AS file_key, UsKey, ThemKey,
         ReceivedAt AS file_time, strlen(Plaintext) AS bytes FROM inbound_files
  UNION ALL
  SELECT DISTINCT 'outbound', OutboundFileKey, UsKey, ThemKey, CreatedAt, strlen(Plaintext)
  FROM outbound_files
)
, m AS (SELECT direction, UsKey, CAST(date_trunc('month', file_time) AS DATE) AS month FROM f)
SELECT 0 AS level, direction, UsKey, month, count(*) AS n_files FROM m GROUP BY 2, 3, 4
UNION ALL SELECT 1, direction, UsKey, NULL, count(*) FROM m GROUP BY 2, 3
UNION ALL SELECT 2, direction, NULL, NULL, count(*) FROM m GROUP BY 2
UNION ALL SELECT 3, NULL, NULL, NULL, count(*) FROM m
