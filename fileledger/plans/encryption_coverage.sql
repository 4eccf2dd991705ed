-- Encryption flag against stored ciphertext, per organisation.
WITH o AS (SELECT DISTINCT * FROM outbound_files)
SELECT UsKey, count(*) AS n_files, count(*) FILTER (WHERE Ciphered) AS n_ciphered,
       count(*) FILTER (WHERE Ciphered AND Ciphertext IS NULL) AS n_flag_without_text,
       count(*) FILTER (WHERE NOT Ciphered AND Ciphertext IS NOT NULL) AS n_text_without_flag
FROM o GROUP BY 1
