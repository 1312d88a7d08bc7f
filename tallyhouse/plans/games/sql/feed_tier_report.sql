SELECT risk_tier, count(*) AS events, sum(count(*)) OVER ()::BIGINT AS total_events
FROM {{accepted_messages}}
GROUP BY risk_tier
