-- Every inbound row with the names of its NULL required columns, in table order.
SELECT *, list_filter([
  CASE WHEN InboundFileKey IS NULL THEN 'InboundFileKey' END, CASE WHEN InboundFileId IS NULL THEN 'InboundFileId' END,
  CASE WHEN UsKey IS NULL THEN 'UsKey' END, CASE WHEN UsCommonCode IS NULL THEN 'UsCommonCode' END,
  CASE WHEN ThemKey IS NULL THEN 'ThemKey' END, CASE WHEN ThemCommonCode IS NULL THEN 'ThemCommonCode' END,
  CASE WHEN Filename IS NULL THEN 'Filename' END, CASE WHEN Plaintext IS NULL THEN 'Plaintext' END,
  CASE WHEN Ciphertext IS NULL THEN 'Ciphertext' END, CASE WHEN ReceivedAt IS NULL THEN 'ReceivedAt' END,
  CASE WHEN TransactionId IS NULL THEN 'TransactionId' END, CASE WHEN Processed IS NULL THEN 'Processed' END
], lambda x: x IS NOT NULL) AS missing
FROM inbound_files
