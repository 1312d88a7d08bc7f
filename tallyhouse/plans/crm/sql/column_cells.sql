-- Every cell of the four tables as `text`, and as a `number` where the column is numeric.
WITH cells AS (
    SELECT 'deals' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM deals)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accounts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM accounts)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales_teams', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_teams)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT *, CASE
    WHEN column_name IN ('close_value', 'year_established', 'revenue', 'employees', 'sales_price')
    THEN text::DECIMAL(14, 2)
END AS number
FROM cells
