-- Files whose organisation or partner is NULL or unlisted.
WITH k AS (
  SELECT DISTINCT 'inbound' AS direction, InboundFileKey AS file_key, UsKey, ThemKey FROM inbound_files
  UNION ALL SELECT DISTINCT 'outbound', OutboundFileKey, UsKey, ThemKey FROM outbound_files
)
, r AS (SELECT k.*, UsKey IS NULL OR UsKey NOT IN (SELECT UsKey FROM us_orgs) AS no_org,
               ThemKey IS NULL OR ThemKey NOT IN (SELECT ThemKey FROM them_partners) AS no_partner FROM k)
SELECT direction, file_key, UsKey, ThemKey,
       CASE WHEN no_org AND no_partner THEN 'no_org_no_partner' WHEN no_org THEN 'no_org' ELSE 'no_partner' END AS reason
FROM r WHERE no_org OR no_partner
