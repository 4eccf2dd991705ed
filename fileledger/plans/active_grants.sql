-- Active grant rows of one user; an invalid key selects nothing.
SELECT NaesbUserKey, UsKey, Inactive
FROM user_grants
WHERE Inactive = false
  AND regexp_matches(${user_key}, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
  AND NaesbUserKey = upper(${user_key})
