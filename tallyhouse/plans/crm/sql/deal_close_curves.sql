WITH aged AS (
    SELECT series, deal_stage,
           CASE deal_stage
               WHEN 'Engaging' THEN (SELECT max(greatest(engage_date, close_date)) FROM deals)
               ELSE close_date
           END - engage_date AS age
    FROM deals JOIN products USING (product)
    WHERE deal_stage IN ('Engaging', 'Won', 'Lost')
),
closings AS (
    SELECT series, age, count(*) FILTER (deal_stage = 'Won') AS won,
           count(*) FILTER (deal_stage = 'Lost') AS lost
    FROM aged
    WHERE age >= 0 AND deal_stage <> 'Engaging'
    GROUP BY series, age
),
risks AS (
    SELECT series, age::INT AS age_days,
           (SELECT count(*) FROM aged WHERE series = closings.series AND age >= closings.age) AS at_risk,
           won, lost
    FROM closings
),
shares AS (
    SELECT *, product(1 - (won + lost) / at_risk) OVER by_age AS open_share,
           product(1 - (won + lost) / at_risk)
               OVER (by_age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_before
    FROM risks
    WINDOW by_age AS (PARTITION BY series ORDER BY age_days)
)
SELECT * EXCLUDE (open_before),
       sum(won / at_risk * coalesce(open_before, 1)) OVER (PARTITION BY series ORDER BY age_days)
           AS won_share
FROM shares
