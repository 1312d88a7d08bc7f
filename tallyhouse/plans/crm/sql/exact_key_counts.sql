SELECT column_name, text AS key_value, count(*) AS rows_cnt
FROM {{column_cells}}
WHERE table_name = 'deals' AND column_name IN ('account', 'product', 'sales_agent')
GROUP BY column_name, text
