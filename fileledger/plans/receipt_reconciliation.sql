-- Delivered flag against receipt presence.
WITH o AS (SELECT DISTINCT * FROM outbound_files)
, r AS (SELECT *, coalesce(length(trim(Receipt)) > 0, false) AS has_receipt FROM o)
SELECT OutboundFileKey, ThemKey, Posted, Receipt,
       CASE WHEN Posted AND NOT has_receipt THEN 'posted_no_receipt' ELSE 'receipt_not_posted' END AS issue
FROM r WHERE (Posted AND NOT has_receipt) OR (NOT Posted AND has_receipt)
