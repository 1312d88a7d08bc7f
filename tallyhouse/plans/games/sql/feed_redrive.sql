WITH held AS (
    SELECT kafka_partition, kafka_offset, reason, try(decode(message_value)) AS text
    FROM game_messages JOIN {{feed_quarantine}} USING (kafka_partition, kafka_offset)
),
readable AS MATERIALIZED (FROM held WHERE json_valid(text)),
unwrapped AS (
    SELECT *, CASE json_array_length(text) WHEN 1 THEN text -> 0 ELSE text::JSON END AS object
    FROM readable
),
fields AS (
    SELECT kafka_partition, kafka_offset, reason, lower(field.key) AS name,
           last(field.value ->> '$' ORDER BY field.id) AS value
    FROM unwrapped, json_each(object) AS field
    WHERE json_type(object) = 'OBJECT'
    GROUP BY ALL
),
listings AS (
    SELECT * REPLACE (replace(regexp_replace(rtp, '%$', ''), ',', '.') AS rtp)
    FROM fields PIVOT (first(value) FOR name IN (
        'casino', 'game', 'game_category', 'rtp', 'volatility', 'min_bet', 'max_win',
        'max_multiplier', 'release_year', 'mobile_compatible'
    ))
)
SELECT kafka_partition, kafka_offset, reason, casino, game, game_category, rtp, max_win, risk_tier
FROM {{typed_listings}}
WHERE casino IS NOT NULL AND game_category IS NOT NULL AND (rtp >= 96 OR isnan(rtp))
