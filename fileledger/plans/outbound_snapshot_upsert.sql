-- Keyed outbound table after merging the feed into an empty target: the most
-- advanced row of each key.
SELECT OutboundFileKey, OutboundFileId, UsKey, UsCommonCode, ThemKey, ThemCommonCode, Filename,
       Plaintext, Ciphertext, CreatedAt, Attempt1At, Attempt2At, Attempt3At, Receipt, Result,
       Escalated, EscalatedAt, Debug, EmpowerOutgoingEdiFileKey, DoNotSend, LastLocation,
       Ciphered, Posted
FROM (SELECT *, row_number() OVER (PARTITION BY OutboundFileKey
                                   ORDER BY coalesce(Attempt3At, Attempt2At, Attempt1At, CreatedAt) DESC) AS rn
      FROM (SELECT DISTINCT * FROM outbound_files))
WHERE rn = 1
