SELECT sector, count(DISTINCT account) AS accounts, count(*) AS deals,
       (sum(close_value) FILTER (deal_stage = 'Won'))::DECIMAL(24, 2) AS won_value
FROM deals JOIN accounts USING (account)
GROUP BY sector
