SELECT product, count(*) AS deals, count(DISTINCT account) AS accounts,
       sum(close_value)::DECIMAL(24, 2) AS revenue,
       min(close_date) AS first_close, max(close_date) AS last_close
FROM deals
WHERE deal_stage = 'Won'
GROUP BY product
