FROM {{warehouse_restore_layout}}
