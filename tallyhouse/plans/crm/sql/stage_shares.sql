WITH counts AS (
    SELECT deal_stage, count(*) AS deals, sum(count(*)) OVER () AS all_deals
    FROM deals
    GROUP BY deal_stage
)
SELECT deal_stage, deals,
       (((20000 * deals + all_deals) // (2 * all_deals))::INT * 0.01)::DECIMAL(5, 2) AS pct
FROM counts
