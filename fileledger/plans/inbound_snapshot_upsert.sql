-- Keyed inbound table after merging the feed into an empty target: the latest
-- received row of each key (copies are identical, so ties are harmless here).
SELECT InboundFileKey, InboundFileId, UsKey, UsCommonCode, ThemKey, ThemCommonCode, Filename,
       Plaintext, Ciphertext, ReceivedAt, TransactionId, Processed
FROM (SELECT *, row_number() OVER (PARTITION BY InboundFileKey ORDER BY ReceivedAt DESC) AS rn
      FROM (SELECT DISTINCT * FROM inbound_files))
WHERE rn = 1
