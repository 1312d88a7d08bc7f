WITH states AS (
    SELECT array_id, count(x) AS n, sum(x) AS total, sum(x::HUGEINT * x) AS squares,
           min(x) AS minimum, max(x) AS maximum
    FROM array_values
    GROUP BY array_id
)
FROM {{statistics_of_states}}
