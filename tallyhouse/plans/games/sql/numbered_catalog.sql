SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS seq_no,
       seq_no // 50 || '-' || seq_no % 50 AS message_key
FROM {{catalog_without_empty_fields}}
