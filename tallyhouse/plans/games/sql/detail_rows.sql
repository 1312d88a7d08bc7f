SELECT casino, game, provider, rtp, volatility, jackpot, game_type, game_category, min_bet,
       max_win, release_year, mobile_compatible, max_multiplier, risk_tier,
       kafka_offset, kafka_partition
FROM {{accepted_messages}}
