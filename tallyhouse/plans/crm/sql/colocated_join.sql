SELECT account, sector, count(*) AS deals, count(*) FILTER (deal_stage = 'Won') AS won_deals,
       (sum(close_value) FILTER (deal_stage = 'Won'))::DECIMAL(24, 2) AS won_value
FROM deals JOIN accounts USING (account)
GROUP BY account, sector
