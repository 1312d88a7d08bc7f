SELECT sales_agent, deal_stage, count(*) AS deals FROM deals GROUP BY sales_agent, deal_stage
