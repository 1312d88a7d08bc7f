FROM {{detail_rows}}
