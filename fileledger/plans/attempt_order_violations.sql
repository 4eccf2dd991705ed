-- Inconsistent send histories with the failed checks in order.
WITH o AS (SELECT DISTINCT * FROM outbound_files)
, p AS (SELECT *, list_filter([Attempt1At, Attempt2At, Attempt3At], lambda x: x IS NOT NULL) AS pr FROM o)
, v AS (
  SELECT OutboundFileKey, list_filter([
    CASE WHEN coalesce(Attempt1At < CreatedAt, false) THEN 'first_before_created' END,
    CASE WHEN (Attempt1At IS NULL AND (Attempt2At IS NOT NULL OR Attempt3At IS NOT NULL))
           OR (Attempt2At IS NULL AND Attempt3At IS NOT NULL) THEN 'gap' END,
    CASE WHEN (len(pr) >= 2 AND pr[2] < pr[1]) OR (len(pr) = 3 AND pr[3] < pr[2]) THEN 'out_of_order' END,
    CASE WHEN coalesce(Escalated AND EscalatedAt IS NULL, false) THEN 'escalated_without_time' END,
    CASE WHEN coalesce(EscalatedAt IS NOT NULL AND NOT Escalated, false) THEN 'time_without_escalation' END,
    CASE WHEN coalesce(DoNotSend AND (Attempt1At IS NOT NULL OR Attempt2At IS NOT NULL OR Attempt3At IS NOT NULL), false)
         THEN 'held_but_attempted' END
  ], lambda x: x IS NOT NULL) AS violations FROM p)
SELECT OutboundFileKey, violations FROM v WHERE len(violations) > 0
