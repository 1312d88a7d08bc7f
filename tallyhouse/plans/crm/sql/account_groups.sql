SELECT account, coalesce(subsidiary_of, account) AS group_name FROM accounts
