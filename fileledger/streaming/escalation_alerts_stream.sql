-- One alert per escalated outbound file.
SELECT DISTINCT OutboundFileKey, UsKey, ThemKey, EscalatedAt, lower(trim(Result)) AS result
FROM outbound_files WHERE Escalated
