SELECT field_name, spelling, count(*) AS listings, spelling IN ('True', 'true', '1') AS read_as
FROM game_catalog UNPIVOT INCLUDE NULLS (
    spelling FOR field_name IN (mobile_compatible, free_spins_feature, bonus_buy_available)
)
GROUP BY field_name, spelling
