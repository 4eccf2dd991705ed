-- The inbound files that one user's active grants open, with the names of both parties.
WITH opened AS (
  SELECT NaesbUserKey, UsKey, Inactive
  FROM user_grants
  WHERE NOT Inactive
    AND NaesbUserKey = upper(${user_key})
    AND regexp_full_match(${user_key}, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')
)
SELECT InboundFileKey, UsKey, UsCommonCode, ThemKey, ThemCommonCode, Filename, Plaintext,
       Ciphertext, ReceivedAt, TransactionId, Processed, InboundFileId, NaesbUserKey, Inactive,
       org.Name AS UsName, partner.Name AS ThemName
FROM opened
JOIN us_orgs AS org USING (UsKey)
JOIN inbound_files USING (UsKey)
JOIN them_partners AS partner USING (ThemKey)
