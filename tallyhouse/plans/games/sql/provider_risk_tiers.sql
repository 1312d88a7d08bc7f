SELECT provider, risk_tier, count(*) AS listings FROM {{typed_catalog}} GROUP BY provider, risk_tier
