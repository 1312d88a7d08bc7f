SELECT deals.*, series, regional_office
FROM deals JOIN products USING (product) JOIN sales_teams USING (sales_agent)
