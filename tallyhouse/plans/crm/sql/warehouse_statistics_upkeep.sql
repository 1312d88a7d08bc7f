WITH merged_deals AS MATERIALIZED (SELECT * EXCLUDE (change_id) FROM {{deals_upsert}})
SELECT 'loaded' AS phase, * FROM {{analyze_tables}}
UNION ALL
SELECT unnest(['merged', 'rekeyed']), * FROM (WITH deals AS (FROM merged_deals) FROM {{analyze_tables}})
