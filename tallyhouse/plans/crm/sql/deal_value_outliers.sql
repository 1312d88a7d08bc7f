WITH valued AS (
    SELECT opportunity_id, product, close_value, (close_value * 100)::HUGEINT AS cents
    FROM deals
    WHERE deal_stage = 'Won' AND close_value IS NOT NULL
),
spread AS (
    SELECT product, count(*) AS n, sum(cents) AS total,
           count(*) * sum(cents * cents) - sum(cents) * sum(cents) AS scaled_variance
    FROM valued
    GROUP BY product
)
SELECT opportunity_id, product, close_value, total / n / 100 AS product_mean,
       (n * cents - total) / sqrt(scaled_variance) AS z_score
FROM valued JOIN spread USING (product)
WHERE (n * cents - total) * (n * cents - total) > 9 * scaled_variance
