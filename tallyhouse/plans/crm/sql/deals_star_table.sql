SELECT deals.*, sector, office_location, coalesce(subsidiary_of, account) AS group_name,
       series, sales_price, manager, regional_office
FROM deals
JOIN accounts USING (account)
JOIN products USING (product)
JOIN sales_teams USING (sales_agent)
