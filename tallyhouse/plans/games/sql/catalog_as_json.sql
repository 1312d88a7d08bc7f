SELECT row_no, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_no))))::VARCHAR AS message_value
FROM {{catalog_without_empty_fields}}
