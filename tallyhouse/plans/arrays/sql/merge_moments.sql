WITH days AS (SELECT DISTINCT load_date FROM array_values),
states AS (
    SELECT days.load_date, count(x) AS n, sum(x) AS total, sum(x::HUGEINT * x) AS squares,
           min(x) AS minimum, max(x) AS maximum
    FROM days JOIN array_values ON array_values.load_date <= days.load_date
    GROUP BY days.load_date
)
FROM {{statistics_of_states}}
