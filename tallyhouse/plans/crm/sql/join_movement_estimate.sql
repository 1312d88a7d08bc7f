WITH segments AS (FROM {{key_segments}}),
joins(dimension, join_key) AS (
    VALUES ('accounts', 'account'), ('products', 'product'), ('sales_teams', 'sales_agent')
),
trips AS (
    SELECT layout, dimension, table_name = 'deals' AS is_fact,
           wanted.text IS NOT NULL AND wanted.segment <> stored.segment AS moves
    FROM segments AS stored
    JOIN {{layouts}} USING (table_name, column_name)
    JOIN segments AS wanted USING (table_name, id)
    JOIN joins ON join_key = wanted.column_name
)
SELECT layout, dimension,
       count(*) FILTER (is_fact AND moves) AS fact_rows_moved,
       count(*) FILTER (NOT is_fact AND moves) AS dimension_rows_moved,
       3 * count(*) FILTER (NOT is_fact) AS copied_rows,
       CASE WHEN copied_rows < fact_rows_moved + dimension_rows_moved THEN 'copy' ELSE 'move' END
           AS cheaper
FROM trips
GROUP BY layout, dimension
