WITH placed AS (
    SELECT risk_tier,
           time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM {{accepted_messages}}
)
SELECT window_start, risk_tier, count(*) AS events FROM placed GROUP BY window_start, risk_tier
