-- Files with three attempts that were still not delivered.
WITH o AS (SELECT DISTINCT * FROM outbound_files)
SELECT OutboundFileKey, UsKey, ThemKey, CreatedAt, Attempt3At, lower(trim(Result)) AS result, Escalated
FROM o WHERE Attempt3At IS NOT NULL AND Posted = false
