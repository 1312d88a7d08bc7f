WITH written AS (FROM {{catalog_without_empty_fields}})
FROM {{loosely_typed_listings}}
