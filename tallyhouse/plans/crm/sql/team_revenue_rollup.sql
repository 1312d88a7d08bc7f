SELECT CASE grouping(regional_office, manager, sales_agent)
           WHEN 0 THEN 'agent' WHEN 1 THEN 'manager' WHEN 3 THEN 'office' ELSE 'total'
       END AS rollup_level,
       regional_office, manager, sales_agent,
       count(*) AS deals,
       count(DISTINCT account) AS accounts,
       count(*) FILTER (deal_stage = 'Won')
           / nullif(count(*) FILTER (deal_stage IN ('Won', 'Lost')), 0) AS win_rate,
       (sum(close_value) FILTER (deal_stage = 'Won'))::DECIMAL(24, 2) AS revenue
FROM deals JOIN sales_teams USING (sales_agent)
GROUP BY ROLLUP (regional_office, manager, sales_agent)
HAVING count(*) > 0
