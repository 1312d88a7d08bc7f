SELECT array_id, load_date, count(x) AS n,
       coalesce(sum(x), 0)::DECIMAL(38, 0) AS total_sum,
       coalesce(sum(x::HUGEINT * x), 0)::DECIMAL(38, 0) AS sum_squares,
       min(x) AS minimum, max(x) AS maximum
FROM array_values
GROUP BY array_id, load_date
