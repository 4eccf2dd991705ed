-- Partner transactions received in more than one distinct inbound file.
SELECT ThemKey, TransactionId, count(DISTINCT InboundFileKey) AS n_files,
       min(ReceivedAt) AS first_received, max(ReceivedAt) AS last_received
FROM inbound_files WHERE TransactionId IS NOT NULL AND TransactionId <> ''
GROUP BY 1, 2 HAVING count(DISTINCT InboundFileKey) >= 2
