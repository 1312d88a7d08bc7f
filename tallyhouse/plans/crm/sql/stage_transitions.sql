WITH stays AS (
    FROM {{complete_changes}}
    QUALIFY deal_stage IS DISTINCT FROM lag(deal_stage) OVER (
        PARTITION BY opportunity_id ORDER BY changed_at, change_id
    )
),
moves AS (
    SELECT opportunity_id, deal_stage AS from_stage, lead(deal_stage) OVER in_time AS to_stage,
           epoch_us(lead(changed_at) OVER in_time) - epoch_us(changed_at) AS microseconds
    FROM stays
    WINDOW in_time AS (PARTITION BY opportunity_id ORDER BY changed_at, change_id)
)
SELECT from_stage, to_stage, count(*) AS moves, count(DISTINCT opportunity_id) AS deals,
       avg(microseconds) / 1e6 AS avg_seconds
FROM moves
WHERE to_stage IS NOT NULL
GROUP BY from_stage, to_stage
