-- Files per organisation-partner pair in each direction, with the activity span.
WITH f AS (
  SELECT DISTINCT 'inbound' AS direction, InboundFileKey AS file_key, UsKey, ThemKey,
         ReceivedAt AS file_time, strlen(Plaintext) AS bytes FROM inbound_files
  UNION ALL
  SELECT DISTINCT 'outbound', OutboundFileKey, UsKey, ThemKey, CreatedAt, strlen(Plaintext)
  FROM outbound_files
)
SELECT UsKey, ThemKey, count(*) FILTER (WHERE direction = 'inbound') AS n_inbound,
       count(*) FILTER (WHERE direction = 'outbound') AS n_outbound, min(file_time) AS first_at, max(file_time) AS last_at
FROM f GROUP BY 1, 2
