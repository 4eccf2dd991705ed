-- Gaps longer than 72 hours between a partner's consecutive inbound times.
WITH t AS (SELECT DISTINCT ThemKey, ReceivedAt FROM inbound_files WHERE ThemKey IS NOT NULL)
, l AS (SELECT ThemKey, lag(ReceivedAt) OVER (PARTITION BY ThemKey ORDER BY ReceivedAt) AS gap_start,
               ReceivedAt AS gap_end FROM t)
SELECT ThemKey, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours_actual
FROM l WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 72 * 3600e6
