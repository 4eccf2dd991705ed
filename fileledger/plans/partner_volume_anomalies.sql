-- Partner-days at least three standard deviations from the previous 28 days.
WITH d AS (
  SELECT ThemKey, CAST(ReceivedAt AS DATE) AS day, count(*) AS n
  FROM (SELECT DISTINCT InboundFileKey, ThemKey, ReceivedAt FROM inbound_files WHERE ThemKey IS NOT NULL)
  GROUP BY 1, 2
), s AS (SELECT ThemKey, min(day) AS a, max(day) AS b FROM d GROUP BY 1)
, cal AS (SELECT s.ThemKey, CAST(g.day AS DATE) AS day FROM s,
          LATERAL (SELECT unnest(generate_series(s.a, s.b, INTERVAL 1 DAY)) AS day) g)
, filled AS (SELECT cal.ThemKey, cal.day, coalesce(d.n, 0) AS n_files FROM cal
             LEFT JOIN d ON d.ThemKey = cal.ThemKey AND d.day = cal.day)
, w AS (SELECT *, count(*) OVER p AS nb, avg(n_files) OVER p AS baseline_mean,
               stddev_pop(n_files) OVER p AS baseline_std
        FROM filled WINDOW p AS (PARTITION BY ThemKey ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT ThemKey, day, n_files, baseline_mean, baseline_std, (n_files - baseline_mean) / baseline_std AS z
FROM w WHERE nb = 28 AND baseline_std > 0 AND abs((n_files - baseline_mean) / baseline_std) >= 3
