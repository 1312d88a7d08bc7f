SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no)), '') FROM game_catalog
