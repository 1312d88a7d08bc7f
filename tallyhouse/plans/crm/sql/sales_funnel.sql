SELECT deal_stage, count(*) AS deals, sum(close_value)::DECIMAL(24, 2) AS total_value
FROM deals JOIN accounts USING (account)
GROUP BY deal_stage
