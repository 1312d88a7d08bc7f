WITH layout(table_name, distribution_key) AS (
    VALUES ('deals', 'opportunity_id'), ('accounts', 'account'),
           ('products', 'product'), ('sales_teams', 'sales_agent')
)
SELECT table_name, distribution_key,
       count(*) FILTER (column_name = distribution_key) AS row_count,
       count(DISTINCT text) FILTER (column_name = distribution_key) AS distinct_keys,
       count(column_name) - count(text) AS null_cells,
       coalesce(sum(length(text)) FILTER (number IS NULL AND column_name NOT LIKE '%date'), 0)
           ::BIGINT AS text_chars,
       (sum(number) FILTER (column_name IN ('close_value', 'revenue', 'sales_price')))
           ::DECIMAL(24, 2) AS amount
FROM layout LEFT JOIN {{column_cells}} USING (table_name)
GROUP BY table_name, distribution_key
