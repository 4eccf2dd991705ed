-- Requested key of each distinct request: the last string among the members named id,
-- in any letter case. Nulls among them change nothing; any other type is invalid.
WITH asked AS (
  SELECT request_id, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN list_filter(json_keys(body), lambda name: lower(name) = 'id') END AS names
  FROM (SELECT DISTINCT request_id, body FROM api_requests)
), typed AS (
  SELECT request_id, body, names,
         list_filter(names, lambda name: json_type(body, '$."' || name || '"') = 'VARCHAR') AS strings,
         list_filter(names, lambda name: json_type(body, '$."' || name || '"') NOT IN ('VARCHAR', 'NULL')) AS others
  FROM asked
), found AS (
  SELECT request_id, CASE WHEN len(others) = 0 AND len(strings) > 0
                          THEN nullif(json_extract_string(body, '$."' || strings[-1] || '"'), '') END AS id
  FROM typed
)
SELECT request_id, id, id IS NOT NULL AS is_valid FROM found
