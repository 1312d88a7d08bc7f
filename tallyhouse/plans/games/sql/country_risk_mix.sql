WITH offers AS (
    SELECT risk_tier, unnest(list_distinct([
        upper(trim(code, ' ')) FOR code IN string_split(country_availability, ',')
    ])) AS country
    FROM {{typed_catalog}}
),
counts AS (
    SELECT country, risk_tier, count(*) AS listings,
           sum(count(*)) OVER (PARTITION BY country) AS in_country
    FROM offers
    WHERE country <> ''
    GROUP BY country, risk_tier
)
SELECT country, risk_tier, listings,
       (((20000 * listings + in_country) // (2 * in_country))::INT * 0.01)::DECIMAL(5, 2) AS pct
FROM counts
