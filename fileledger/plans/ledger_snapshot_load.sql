-- Rows read, distinct rows, distinct rows missing a required value, rows written.
SELECT 'ledger_users' AS table_name, (SELECT count(*) FROM ledger_users) AS n_read, count(*) AS n_distinct,
       count(*) FILTER (WHERE NaesbUserKey IS NULL OR Name IS NULL OR Email IS NULL) AS n_missing,
       count(*) - count(*) FILTER (WHERE NaesbUserKey IS NULL OR Name IS NULL OR Email IS NULL) AS n_written
FROM (SELECT DISTINCT * FROM ledger_users)
UNION ALL
SELECT 'user_grants', (SELECT count(*) FROM user_grants), count(*),
       count(*) FILTER (WHERE NaesbUserKey IS NULL OR UsKey IS NULL OR Inactive IS NULL),
       count(*) - count(*) FILTER (WHERE NaesbUserKey IS NULL OR UsKey IS NULL OR Inactive IS NULL)
FROM (SELECT DISTINCT * FROM user_grants)
UNION ALL
SELECT 'us_orgs', (SELECT count(*) FROM us_orgs), count(*),
       count(*) FILTER (WHERE UsKey IS NULL OR Name IS NULL),
       count(*) - count(*) FILTER (WHERE UsKey IS NULL OR Name IS NULL)
FROM (SELECT DISTINCT * FROM us_orgs)
UNION ALL
SELECT 'them_partners', (SELECT count(*) FROM them_partners), count(*),
       count(*) FILTER (WHERE ThemKey IS NULL OR Name IS NULL),
       count(*) - count(*) FILTER (WHERE ThemKey IS NULL OR Name IS NULL)
FROM (SELECT DISTINCT * FROM them_partners)
UNION ALL
SELECT 'inbound_files', (SELECT count(*) FROM inbound_files), count(*),
       count(*) FILTER (WHERE InboundFileKey IS NULL OR InboundFileId IS NULL OR UsKey IS NULL OR UsCommonCode IS NULL
         OR ThemKey IS NULL OR ThemCommonCode IS NULL OR Filename IS NULL OR Plaintext IS NULL OR Ciphertext IS NULL
         OR ReceivedAt IS NULL OR TransactionId IS NULL OR Processed IS NULL),
       count(*) - count(*) FILTER (WHERE InboundFileKey IS NULL OR InboundFileId IS NULL OR UsKey IS NULL OR UsCommonCode IS NULL
         OR ThemKey IS NULL OR ThemCommonCode IS NULL OR Filename IS NULL OR Plaintext IS NULL OR Ciphertext IS NULL
         OR ReceivedAt IS NULL OR TransactionId IS NULL OR Processed IS NULL)
FROM (SELECT DISTINCT * FROM inbound_files)
UNION ALL
SELECT 'outbound_files', (SELECT count(*) FROM outbound_files), count(*),
       count(*) FILTER (WHERE OutboundFileKey IS NULL OR OutboundFileId IS NULL OR UsKey IS NULL OR UsCommonCode IS NULL
         OR ThemKey IS NULL OR ThemCommonCode IS NULL OR Filename IS NULL OR Plaintext IS NULL OR CreatedAt IS NULL
         OR Escalated IS NULL OR Debug IS NULL OR DoNotSend IS NULL OR Ciphered IS NULL OR Posted IS NULL),
       count(*) - count(*) FILTER (WHERE OutboundFileKey IS NULL OR OutboundFileId IS NULL OR UsKey IS NULL OR UsCommonCode IS NULL
         OR ThemKey IS NULL OR ThemCommonCode IS NULL OR Filename IS NULL OR Plaintext IS NULL OR CreatedAt IS NULL
         OR Escalated IS NULL OR Debug IS NULL OR DoNotSend IS NULL OR Ciphered IS NULL OR Posted IS NULL)
FROM (SELECT DISTINCT * FROM outbound_files)
UNION ALL
SELECT 'login_attempts', (SELECT count(*) FROM login_attempts), count(*),
       count(*) FILTER (WHERE attempt_id IS NULL OR ts IS NULL),
       count(*) - count(*) FILTER (WHERE attempt_id IS NULL OR ts IS NULL)
FROM (SELECT DISTINCT * FROM login_attempts)
UNION ALL
SELECT 'api_requests', (SELECT count(*) FROM api_requests), count(*),
       count(*) FILTER (WHERE request_id IS NULL OR ts IS NULL OR route IS NULL),
       count(*) - count(*) FILTER (WHERE request_id IS NULL OR ts IS NULL OR route IS NULL)
FROM (SELECT DISTINCT * FROM api_requests)
