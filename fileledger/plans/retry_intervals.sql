-- Waits between creation and attempts, in seconds.
WITH o AS (SELECT DISTINCT * FROM outbound_files)
SELECT OutboundFileKey,
       CAST((Attempt1At IS NOT NULL) AS INT) + CAST((Attempt2At IS NOT NULL) AS INT) + CAST((Attempt3At IS NOT NULL) AS INT) AS n_attempts,
       (epoch_us(Attempt1At) - epoch_us(CreatedAt)) / 1e6 AS create_to_first_s,
       (epoch_us(Attempt2At) - epoch_us(Attempt1At)) / 1e6 AS first_to_second_s,
       (epoch_us(Attempt3At) - epoch_us(Attempt2At)) / 1e6 AS second_to_third_s
FROM o WHERE Attempt1At IS NOT NULL OR Attempt2At IS NOT NULL OR Attempt3At IS NOT NULL
