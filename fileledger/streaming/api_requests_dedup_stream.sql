-- The request log with replayed copies dropped.
SELECT DISTINCT request_id, ts, route, auth_header, body FROM api_requests
