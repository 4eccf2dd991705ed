-- The five busiest partners of each listed organisation over both directions.
WITH f AS (
  SELECT DISTINCT 'inbound' AS direction, InboundFileKey AS file_key, UsKey, ThemKey,
         ReceivedAt AS file_time, strlen(Plaintext) AS bytes FROM inbound_files
  UNION ALL
  SELECT DISTINCT 'outbound', OutboundFileKey, UsKey, ThemKey, CreatedAt, strlen(Plaintext)
  FROM outbound_files
)
, c AS (SELECT UsKey, ThemKey, count(*) AS n_files FROM f
        WHERE ThemKey IS NOT NULL AND UsKey IN (SELECT UsKey FROM us_orgs) GROUP BY 1, 2)
, r AS (SELECT *, row_number() OVER (PARTITION BY UsKey ORDER BY n_files DESC, ThemKey) AS rank FROM c)
SELECT UsKey, CAST(rank AS INT) AS rank, ThemKey, n_files FROM r WHERE rank <= 5
