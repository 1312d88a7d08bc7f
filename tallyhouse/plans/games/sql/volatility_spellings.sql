SELECT 'volatility' AS field_name, raw.volatility AS spelling, count(*) AS listings,
       volatility_label AS read_as
FROM game_catalog AS raw JOIN {{typed_catalog}} USING (row_no)
GROUP BY ALL
