-- Payload size profile per direction and partner.
WITH f AS (
  SELECT DISTINCT 'inbound' AS direction, InboundFileKey AS file_key, UsKey, ThemKey,
         ReceivedAt AS file_time, strlen(Plaintext) AS bytes FROM inbound_files
  UNION ALL
  SELECT DISTINCT 'outbound', OutboundFileKey, UsKey, ThemKey, CreatedAt, strlen(Plaintext)
  FROM outbound_files
)
SELECT direction, ThemKey, count(*) AS n_files, count(*) FILTER (WHERE bytes = 0) AS n_empty,
       min(bytes) AS min_bytes, max(bytes) AS max_bytes, avg(bytes) AS avg_bytes
FROM f GROUP BY 1, 2
