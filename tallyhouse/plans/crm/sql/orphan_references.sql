WITH unmatched AS (
    SELECT 'account' AS column_name, account AS missing_value, close_value
    FROM deals ANTI JOIN accounts USING (account)
    UNION ALL
    SELECT 'product', product, close_value FROM deals ANTI JOIN products USING (product)
    UNION ALL
    SELECT 'sales_agent', sales_agent, close_value
    FROM deals ANTI JOIN sales_teams USING (sales_agent)
)
SELECT column_name, missing_value, count(*) AS deals,
       sum(close_value)::DECIMAL(24, 2) AS total_value
FROM unmatched
GROUP BY column_name, missing_value
