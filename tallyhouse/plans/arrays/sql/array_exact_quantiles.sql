WITH arrays AS (
    SELECT array_id, count(x) AS n, list(x ORDER BY x NULLS LAST) AS sorted
    FROM array_values
    GROUP BY array_id
)
SELECT array_id, n,
       sorted[(25 * n + 99) // 100] AS p25,
       sorted[(50 * n + 99) // 100] AS p50,
       sorted[(75 * n + 99) // 100] AS p75,
       sorted[(99 * n + 99) // 100] AS p99
FROM arrays
