-- The statistics of each row of the enclosing statement's `states`.
SELECT * EXCLUDE (n, total, squares, minimum, maximum),
       n::BIGINT AS n,
       total::DECIMAL(38, 0) AS total_sum,
       total::DOUBLE / n AS mean,
       (n * squares - total * total)::DOUBLE / (n::HUGEINT * n) AS variance,
       minimum,
       maximum
FROM states
