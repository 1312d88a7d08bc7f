SELECT *, object ->> 'casino' AS casino, object ->> 'game' AS game,
       object ->> 'provider' AS provider, object ->> 'rtp' AS rtp,
       object ->> 'volatility' AS volatility, object ->> 'jackpot' AS jackpot,
       object ->> 'country_availability' AS country_availability,
       object ->> 'min_bet' AS min_bet, object ->> 'max_win' AS max_win,
       object ->> 'game_type' AS game_type, object ->> 'game_category' AS game_category,
       object ->> 'license_jurisdiction' AS license_jurisdiction,
       object ->> 'release_year' AS release_year, object ->> 'currency' AS currency,
       object ->> 'mobile_compatible' AS mobile_compatible,
       object ->> 'free_spins_feature' AS free_spins_feature,
       object ->> 'bonus_buy_available' AS bonus_buy_available,
       object ->> 'max_multiplier' AS max_multiplier, object ->> 'languages' AS languages,
       object ->> 'last_updated' AS last_updated
FROM {{message_objects}}
