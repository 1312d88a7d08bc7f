WITH totals AS (
    SELECT regional_office, date_trunc('quarter', close_date)::DATE AS quarter_start, sales_agent,
           count(*) AS deals, sum(close_value)::DECIMAL(24, 2) AS revenue
    FROM deals JOIN sales_teams USING (sales_agent)
    WHERE deal_stage = 'Won' AND close_date IS NOT NULL
    GROUP BY ALL
)
SELECT regional_office, quarter_start,
       row_number() OVER (
           PARTITION BY regional_office, quarter_start ORDER BY revenue DESC NULLS LAST, sales_agent
       )::INT AS agent_rank,
       sales_agent, deals, revenue
FROM totals
QUALIFY agent_rank <= 5
