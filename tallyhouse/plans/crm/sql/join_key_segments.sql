SELECT column_name AS distribution_key, segment, count(*) AS rows_cnt
FROM {{key_segments}}
WHERE table_name = 'deals' AND column_name IN ('account', 'product', 'sales_agent')
GROUP BY column_name, segment
