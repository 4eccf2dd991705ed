-- Every outbound row with the names of its NULL required columns, in table order.
SELECT *, list_filter([
  CASE WHEN OutboundFileKey IS NULL THEN 'OutboundFileKey' END, CASE WHEN OutboundFileId IS NULL THEN 'OutboundFileId' END,
  CASE WHEN UsKey IS NULL THEN 'UsKey' END, CASE WHEN UsCommonCode IS NULL THEN 'UsCommonCode' END,
  CASE WHEN ThemKey IS NULL THEN 'ThemKey' END, CASE WHEN ThemCommonCode IS NULL THEN 'ThemCommonCode' END,
  CASE WHEN Filename IS NULL THEN 'Filename' END, CASE WHEN Plaintext IS NULL THEN 'Plaintext' END,
  CASE WHEN CreatedAt IS NULL THEN 'CreatedAt' END, CASE WHEN Escalated IS NULL THEN 'Escalated' END,
  CASE WHEN Debug IS NULL THEN 'Debug' END, CASE WHEN DoNotSend IS NULL THEN 'DoNotSend' END,
  CASE WHEN Ciphered IS NULL THEN 'Ciphered' END, CASE WHEN Posted IS NULL THEN 'Posted' END
], lambda x: x IS NOT NULL) AS missing
FROM outbound_files
