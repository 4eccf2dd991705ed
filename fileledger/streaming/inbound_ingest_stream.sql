-- Complete inbound rows, once per file key.
SELECT DISTINCT * FROM inbound_files
WHERE InboundFileKey IS NOT NULL AND InboundFileId IS NOT NULL AND UsKey IS NOT NULL AND UsCommonCode IS NOT NULL
  AND ThemKey IS NOT NULL AND ThemCommonCode IS NOT NULL AND Filename IS NOT NULL AND Plaintext IS NOT NULL
  AND Ciphertext IS NOT NULL AND ReceivedAt IS NOT NULL AND TransactionId IS NOT NULL AND Processed IS NOT NULL
