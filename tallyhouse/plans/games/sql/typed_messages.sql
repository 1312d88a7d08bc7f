WITH listings AS (FROM {{decoded_messages}})
FROM {{typed_listings}}
