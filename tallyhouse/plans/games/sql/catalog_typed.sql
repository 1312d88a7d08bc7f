SELECT row_no, casino, game, jackpot, rtp, min_bet, max_win, max_multiplier, release_year,
       mobile_compatible
FROM {{loosely_typed_catalog}}
