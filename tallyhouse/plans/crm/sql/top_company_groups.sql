WITH won AS (FROM deals WHERE deal_stage = 'Won'),
groups AS (SELECT account, coalesce(subsidiary_of, account) AS group_name FROM accounts)
SELECT group_name, count(DISTINCT opportunity_id) AS deals,
       sum(close_value)::DECIMAL(24, 2) AS revenue
FROM won JOIN groups USING (account)
GROUP BY group_name
ORDER BY revenue DESC NULLS LAST, group_name
LIMIT 20
