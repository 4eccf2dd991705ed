-- Account records under public names, flagged when Name or Email is missing.
SELECT NaesbUserKey AS user_key, Name AS user_name, Email AS user_email, false AS user_admin,
       (Name IS NULL OR Email IS NULL) AS rejected
FROM ledger_users
