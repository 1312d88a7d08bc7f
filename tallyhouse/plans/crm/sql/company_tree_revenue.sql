SELECT above AS account, count(DISTINCT paths.account) AS members,
       count(opportunity_id) AS won_deals, sum(close_value)::DECIMAL(24, 2) AS revenue
FROM {{ownership_paths}} AS paths
LEFT JOIN (FROM deals WHERE deal_stage = 'Won') AS won ON won.account = paths.account
WHERE above IN (SELECT account FROM accounts)
GROUP BY above
