-- Files and payload bytes per direction, organisation, partner and day.
WITH f AS (
  SELECT DISTINCT 'inbound' AS direction, InboundFileKey AS file_key, UsKey, ThemKey,
         ReceivedAt AS file_time, strlen(Plaintext) AS bytes FROM inbound_files
  UNION ALL
  SELECT DISTINCT 'outbound', OutboundFileKey, UsKey, ThemKey, CreatedAt, strlen(Plaintext)
  FROM outbound_files
)
SELECT direction, UsKey, ThemKey, CAST(file_time AS DATE) AS day, count(*) AS n_files,
       coalesce(sum(bytes), 0) AS payload_bytes
FROM f GROUP BY 1, 2, 3, 4
