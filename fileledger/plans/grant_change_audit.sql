-- Grants whose state differs between the earlier and the present table.
WITH was AS (
  SELECT NaesbUserKey, UsKey, coalesce(bool_or(NOT Inactive), false) AS was_active
  FROM user_grants_before GROUP BY ALL
), now AS (
  SELECT NaesbUserKey, UsKey, coalesce(bool_or(NOT Inactive), false) AS is_active
  FROM user_grants GROUP BY ALL
)
SELECT NaesbUserKey, UsKey,
       CASE WHEN was_active IS NULL THEN 'added' WHEN is_active IS NULL THEN 'revoked' ELSE 'flipped' END AS change,
       was_active, is_active
FROM was FULL JOIN now USING (NaesbUserKey, UsKey)
WHERE was_active IS DISTINCT FROM is_active
