WITH counts AS (
    SELECT account, count(*) AS deals, sum(count(*)) OVER () AS all_deals,
           sum(count(*)) OVER (ORDER BY count(*) DESC, account NULLS LAST) AS so_far
    FROM deals
    GROUP BY account
)
SELECT account, deals,
       (((20000 * deals + all_deals) // (2 * all_deals))::INT * 0.01)::DECIMAL(5, 2) AS pct,
       (((20000 * so_far + all_deals) // (2 * all_deals))::INT * 0.01)::DECIMAL(5, 2)
           AS cumulative_pct
FROM counts
