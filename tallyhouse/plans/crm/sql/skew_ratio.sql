WITH counts AS (
    SELECT table_name, column_name, segment, count(*) AS rows_cnt FROM {{key_segments}} GROUP BY ALL
)
SELECT table_name, column_name AS distribution_key, max(rows_cnt) AS max_rows,
       min(rows_cnt) AS min_rows, max(rows_cnt) / min(rows_cnt) AS skew_ratio,
       (4 - count(segment))::INT AS empty_segments
FROM (SELECT DISTINCT table_name, column_name FROM {{layouts}})
LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name
