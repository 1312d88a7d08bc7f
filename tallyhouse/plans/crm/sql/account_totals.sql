SELECT account, count(*) AS deals, sum(close_value)::DECIMAL(24, 2) AS total_value
FROM deals
GROUP BY account
