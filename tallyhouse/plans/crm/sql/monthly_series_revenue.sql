WITH months AS (
    SELECT series, date_trunc('month', close_date)::DATE AS month_start, count(*) AS deals,
           sum(close_value)::DECIMAL(24, 2) AS revenue,
           sum(sales_price)::DECIMAL(24, 2) AS list_value
    FROM deals JOIN products USING (product)
    WHERE deal_stage = 'Won' AND close_date IS NOT NULL AND close_value IS NOT NULL
    GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(list_value, 0)::DOUBLE AS price_ratio,
       sum(revenue) OVER (PARTITION BY series ORDER BY month_start)::DECIMAL(34, 2)
           AS running_revenue
FROM months
