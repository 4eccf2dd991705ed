-- Key formats of every key column: NULL, canonical upper-case GUID, GUID in
-- another case, or not a GUID.
SELECT 'ledger_users' AS table_name, 'NaesbUserKey' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NaesbUserKey IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(NaesbUserKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_canonical,
       count(*) FILTER (WHERE regexp_matches(NaesbUserKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') AND NOT regexp_matches(NaesbUserKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_other_case,
       count(*) FILTER (WHERE NaesbUserKey IS NOT NULL AND NOT regexp_matches(NaesbUserKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')) AS n_invalid
FROM ledger_users
UNION ALL
SELECT 'user_grants' AS table_name, 'NaesbUserKey' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NaesbUserKey IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(NaesbUserKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_canonical,
       count(*) FILTER (WHERE regexp_matches(NaesbUserKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') AND NOT regexp_matches(NaesbUserKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_other_case,
       count(*) FILTER (WHERE NaesbUserKey IS NOT NULL AND NOT regexp_matches(NaesbUserKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')) AS n_invalid
FROM user_grants
UNION ALL
SELECT 'user_grants' AS table_name, 'UsKey' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE UsKey IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(UsKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_canonical,
       count(*) FILTER (WHERE regexp_matches(UsKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') AND NOT regexp_matches(UsKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_other_case,
       count(*) FILTER (WHERE UsKey IS NOT NULL AND NOT regexp_matches(UsKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')) AS n_invalid
FROM user_grants
UNION ALL
SELECT 'us_orgs' AS table_name, 'UsKey' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE UsKey IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(UsKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_canonical,
       count(*) FILTER (WHERE regexp_matches(UsKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') AND NOT regexp_matches(UsKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_other_case,
       count(*) FILTER (WHERE UsKey IS NOT NULL AND NOT regexp_matches(UsKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')) AS n_invalid
FROM us_orgs
UNION ALL
SELECT 'them_partners' AS table_name, 'ThemKey' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ThemKey IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(ThemKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_canonical,
       count(*) FILTER (WHERE regexp_matches(ThemKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') AND NOT regexp_matches(ThemKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_other_case,
       count(*) FILTER (WHERE ThemKey IS NOT NULL AND NOT regexp_matches(ThemKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')) AS n_invalid
FROM them_partners
UNION ALL
SELECT 'inbound_files' AS table_name, 'InboundFileKey' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE InboundFileKey IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(InboundFileKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_canonical,
       count(*) FILTER (WHERE regexp_matches(InboundFileKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') AND NOT regexp_matches(InboundFileKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_other_case,
       count(*) FILTER (WHERE InboundFileKey IS NOT NULL AND NOT regexp_matches(InboundFileKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')) AS n_invalid
FROM inbound_files
UNION ALL
SELECT 'inbound_files' AS table_name, 'UsKey' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE UsKey IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(UsKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_canonical,
       count(*) FILTER (WHERE regexp_matches(UsKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') AND NOT regexp_matches(UsKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_other_case,
       count(*) FILTER (WHERE UsKey IS NOT NULL AND NOT regexp_matches(UsKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')) AS n_invalid
FROM inbound_files
UNION ALL
SELECT 'inbound_files' AS table_name, 'ThemKey' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ThemKey IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(ThemKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_canonical,
       count(*) FILTER (WHERE regexp_matches(ThemKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') AND NOT regexp_matches(ThemKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_other_case,
       count(*) FILTER (WHERE ThemKey IS NOT NULL AND NOT regexp_matches(ThemKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')) AS n_invalid
FROM inbound_files
UNION ALL
SELECT 'outbound_files' AS table_name, 'OutboundFileKey' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE OutboundFileKey IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(OutboundFileKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_canonical,
       count(*) FILTER (WHERE regexp_matches(OutboundFileKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') AND NOT regexp_matches(OutboundFileKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_other_case,
       count(*) FILTER (WHERE OutboundFileKey IS NOT NULL AND NOT regexp_matches(OutboundFileKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')) AS n_invalid
FROM outbound_files
UNION ALL
SELECT 'outbound_files' AS table_name, 'UsKey' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE UsKey IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(UsKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_canonical,
       count(*) FILTER (WHERE regexp_matches(UsKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') AND NOT regexp_matches(UsKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_other_case,
       count(*) FILTER (WHERE UsKey IS NOT NULL AND NOT regexp_matches(UsKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')) AS n_invalid
FROM outbound_files
UNION ALL
SELECT 'outbound_files' AS table_name, 'ThemKey' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ThemKey IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(ThemKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_canonical,
       count(*) FILTER (WHERE regexp_matches(ThemKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') AND NOT regexp_matches(ThemKey, '^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$')) AS n_other_case,
       count(*) FILTER (WHERE ThemKey IS NOT NULL AND NOT regexp_matches(ThemKey, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')) AS n_invalid
FROM outbound_files
