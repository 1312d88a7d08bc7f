FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_no))) FROM {{catalog_without_empty_fields}})
UNPIVOT (missing FOR field_name IN (COLUMNS(*)))
