WITH nulls AS (
    SELECT unnest([
        CASE WHEN opportunity_id IS NULL THEN 'null_opportunity_id' END,
        CASE WHEN sales_agent IS NULL THEN 'null_sales_agent' END,
        CASE WHEN product IS NULL THEN 'null_product' END,
        CASE WHEN deal_stage IS NULL THEN 'null_deal_stage' END
    ]) AS check_name
    FROM deal_changes
),
keyed AS (FROM deal_changes WHERE opportunity_id IS NOT NULL)
SELECT 'repeated_composite_key' AS check_name, opportunity_id, changed_at, count(*) AS row_count
FROM keyed GROUP BY opportunity_id, changed_at HAVING count(*) > 1
UNION ALL
SELECT 'repeated_key', opportunity_id, NULL, count(*)
FROM keyed GROUP BY opportunity_id HAVING count(*) > 1
UNION ALL
SELECT check_name, NULL, NULL, count(*) FROM nulls WHERE check_name IS NOT NULL GROUP BY check_name
