WITH cells AS (
    SELECT column_name, text,
           count(*) OVER (PARTITION BY column_name, text) AS value_rows,
           count(*) OVER (PARTITION BY column_name, segment) AS segment_rows
    FROM {{key_segments}}
    WHERE table_name = 'deals'
)
SELECT column_name, count(DISTINCT text) AS distinct_values, count(*) - count(text) AS null_rows,
       max(value_rows) AS top_value_rows, max(segment_rows) AS fullest_segment_rows,
       row_number() OVER (ORDER BY max(segment_rows), column_name)::INT AS key_rank
FROM cells
GROUP BY column_name
