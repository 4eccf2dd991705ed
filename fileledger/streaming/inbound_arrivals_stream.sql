-- Hourly inbound arrivals and payload bytes per partner.
SELECT ThemKey, date_trunc('hour', ReceivedAt) AS window_start, count(*) AS n_files,
       coalesce(sum(strlen(Plaintext)), 0) AS payload_bytes
FROM (SELECT DISTINCT * FROM inbound_files) GROUP BY 1, 2
