-- Files waiting to be sent at the latest creation time, with their age.
WITH o AS (SELECT DISTINCT * FROM outbound_files)
, m AS (SELECT max(CreatedAt) AS as_of FROM outbound_files)
SELECT OutboundFileKey, UsKey, ThemKey, CreatedAt,
       (epoch_us(m.as_of) - epoch_us(CreatedAt)) / 3600e6 AS age_hours
FROM o, m
WHERE DoNotSend = false AND Attempt1At IS NULL AND Attempt2At IS NULL AND Attempt3At IS NULL
  AND CreatedAt <= m.as_of
