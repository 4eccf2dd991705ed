-- Public profile of every account; the stored admin flag is not read.
SELECT NaesbUserKey, Name, Email, false AS IsAdmin FROM ledger_users
