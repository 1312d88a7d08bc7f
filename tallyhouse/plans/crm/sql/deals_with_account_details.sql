SELECT deals.*, accounts.* EXCLUDE (account) FROM deals JOIN accounts USING (account)
