SELECT 'release_year' AS field_name, raw.release_year AS spelling, count(*) AS listings,
       typed.release_year AS read_as
FROM game_catalog AS raw JOIN {{typed_catalog}} AS typed USING (row_no)
GROUP BY ALL
