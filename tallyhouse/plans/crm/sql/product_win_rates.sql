WITH counts AS (
    SELECT product, count(*) FILTER (deal_stage = 'Won') AS won,
           count(*) FILTER (deal_stage IN ('Won', 'Lost')) AS decided
    FROM deals
    GROUP BY product
)
SELECT product, decided,
       (((20000 * won + decided) // nullif(2 * decided, 0))::INT * 0.01)::DECIMAL(5, 2) AS won_pct
FROM counts
