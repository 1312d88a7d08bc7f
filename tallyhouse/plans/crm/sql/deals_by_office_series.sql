SELECT regional_office, series, count(*) AS deals
FROM deals JOIN products USING (product) JOIN sales_teams USING (sales_agent)
GROUP BY regional_office, series
