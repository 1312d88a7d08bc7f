SELECT account, sector, office_location FROM accounts
