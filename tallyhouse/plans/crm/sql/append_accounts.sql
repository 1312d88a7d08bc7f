FROM accounts
