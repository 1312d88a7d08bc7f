WITH every AS (
    SELECT table_name, column_name, unnest([0, 1, 2, 3]) AS segment
    FROM {{layouts}}
    WHERE layout = 'changed'
),
counts AS (
    SELECT table_name, segment, column_name AS distribution_key, count(id) AS rows_cnt
    FROM every LEFT JOIN {{key_segments}} USING (table_name, column_name, segment)
    GROUP BY ALL
)
SELECT *,
       (((20000 * rows_cnt + sum(rows_cnt) OVER one_table)
           // nullif(2 * sum(rows_cnt) OVER one_table, 0))::INT * 0.01)::DECIMAL(5, 2) AS pct,
       max(rows_cnt) OVER one_table / min(nullif(rows_cnt, 0)) OVER one_table AS skew_ratio
FROM counts
WINDOW one_table AS (PARTITION BY table_name)
ORDER BY table_name, segment
