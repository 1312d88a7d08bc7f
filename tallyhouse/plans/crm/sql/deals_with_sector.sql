SELECT deals.*, sector FROM deals JOIN accounts USING (account)
