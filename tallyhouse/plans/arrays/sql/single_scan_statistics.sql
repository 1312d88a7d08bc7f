FROM {{column_statistics}}
