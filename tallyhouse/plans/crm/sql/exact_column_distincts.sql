SELECT table_name, column_name, count(text) AS non_null_rows,
       count(DISTINCT text) AS distinct_values
FROM {{column_cells}}
GROUP BY table_name, column_name
