WITH counts AS (
    SELECT table_name, segment, count(*) AS rows_cnt,
           sum(count(*)) OVER (PARTITION BY table_name) AS all_rows
    FROM {{key_segments}} JOIN {{layouts}} USING (table_name, column_name)
    WHERE layout = 'initial' AND table_name IN ('deals', 'accounts')
    GROUP BY table_name, segment
)
SELECT table_name, segment, rows_cnt,
       (((20000 * rows_cnt + all_rows) // (2 * all_rows))::INT * 0.01)::DECIMAL(5, 2) AS pct
FROM counts
ORDER BY table_name, segment
