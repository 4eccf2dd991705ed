-- File keys stored in several rows, with their number of distinct rows.
SELECT 'inbound' AS direction, InboundFileKey AS file_key, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM inbound_files i2 WHERE i2.InboundFileKey = i.InboundFileKey)) AS n_variants
FROM inbound_files i GROUP BY InboundFileKey HAVING count(*) >= 2
UNION ALL
SELECT 'outbound', OutboundFileKey, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM outbound_files o2 WHERE o2.OutboundFileKey = o.OutboundFileKey))
FROM outbound_files o GROUP BY OutboundFileKey HAVING count(*) >= 2
