SELECT risk_tier, count(*) AS events FROM {{accepted_messages}} GROUP BY risk_tier
