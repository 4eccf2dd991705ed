-- Per partner, the time from the latest attempt before a file's first receipt to that receipt.
WITH received AS (
  SELECT OutboundFileKey, min(ReceivedAt) AS moment FROM delivery_receipts GROUP BY OutboundFileKey
), lags AS (
  SELECT ThemKey, (epoch_us(moment) - epoch_us(greatest(
           CASE WHEN Attempt1At <= moment THEN Attempt1At END, CASE WHEN Attempt2At <= moment THEN Attempt2At END,
           CASE WHEN Attempt3At <= moment THEN Attempt3At END))) / 1e6 AS lag
  FROM (SELECT DISTINCT OutboundFileKey, ThemKey, Attempt1At, Attempt2At, Attempt3At FROM outbound_files)
  JOIN received USING (OutboundFileKey)
)
SELECT ThemKey, count(*) AS n_receipted, count(*) - count(lag) AS n_unmatched, median(lag) AS median_s,
       max(lag) AS max_s
FROM lags GROUP BY ThemKey
