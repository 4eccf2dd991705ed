-- Login names shared by several accounts and the account their logins choose.
SELECT lower(rtrim(Email, ' ')) AS email_norm, count(*) AS n_accounts,
       count(DISTINCT Password) AS n_passwords, min(NaesbUserKey) AS winner_key
FROM ledger_users WHERE Email IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
