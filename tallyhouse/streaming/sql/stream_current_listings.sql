SELECT casino, game, provider, game_category, rtp, risk_tier, sent_at, kafka_partition, kafka_offset
FROM {{accepted_messages}}
WHERE game IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY casino, game ORDER BY sent_at DESC, kafka_partition DESC, kafka_offset DESC
) = 1
