WITH listings AS (FROM {{catalog_without_empty_fields}})
FROM {{typed_listings}}
