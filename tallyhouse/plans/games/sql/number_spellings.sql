WITH cells AS (
    SELECT unnest(['rtp', 'min_bet', 'max_win', 'max_multiplier']) AS field_name,
           unnest([raw.rtp, raw.min_bet, raw.max_win, raw.max_multiplier]) AS spelling,
           unnest([typed.rtp, typed.min_bet, typed.max_win, typed.max_multiplier]) AS read_as
    FROM game_catalog AS raw JOIN {{typed_catalog}} AS typed USING (row_no)
)
SELECT field_name, spelling, count(*) AS listings, read_as FROM cells GROUP BY ALL
