-- One outcome per distinct request on the listing route of the direction:
-- bad_request, no_rows or ok, with listing rows and rows missing a required value.
WITH r AS (
  SELECT DISTINCT request_id, body FROM api_requests WHERE route = ${route}
), k AS (
  SELECT request_id, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN list_filter(json_keys(body), lambda x: lower(x) = 'id') END AS ks
  FROM r
), v AS (
  SELECT request_id, CASE WHEN len(list_filter(ks, lambda x: json_type(body, '$."' || x || '"') NOT IN ('VARCHAR', 'NULL'))) = 0
    THEN json_extract_string(body, '$."' || list_filter(ks, lambda x: json_type(body, '$."' || x || '"') = 'VARCHAR')[-1] || '"') END AS s
  FROM k
), q AS (
  SELECT request_id, coalesce(length(s) > 0, false) AS ok_body,
         CASE WHEN regexp_matches(s, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') THEN upper(s) END AS user_key FROM v
), rows AS (
  SELECT q.request_id, count(*) AS n_rows, count(*) FILTER (WHERE ${missing}) AS n_rejected
  FROM q JOIN user_grants g ON g.NaesbUserKey = q.user_key AND g.Inactive = false
  JOIN ${files} f ON f.UsKey = g.UsKey
  JOIN us_orgs o ON o.UsKey = f.UsKey
  JOIN them_partners p ON p.ThemKey = f.ThemKey
  WHERE q.ok_body
  GROUP BY 1
)
SELECT q.request_id,
       CASE WHEN NOT q.ok_body THEN 'bad_request' WHEN coalesce(rows.n_rows, 0) = 0 THEN 'no_rows' ELSE 'ok' END AS status,
       CASE WHEN q.ok_body THEN coalesce(rows.n_rows, 0) ELSE 0 END AS n_rows,
       CASE WHEN q.ok_body THEN coalesce(rows.n_rejected, 0) ELSE 0 END AS n_rejected
FROM q LEFT JOIN rows ON rows.request_id = q.request_id
