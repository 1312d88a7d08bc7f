FROM accounts ORDER BY year_established NULLS LAST, account
