SELECT table_name, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       first(text ORDER BY number NULLS LAST, text NULLS LAST) AS min_value,
       first(text ORDER BY number DESC NULLS LAST, text DESC NULLS LAST) AS max_value
FROM {{column_cells}}
GROUP BY table_name, column_name
