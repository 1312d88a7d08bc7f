SELECT row_no, message_key FROM {{numbered_catalog}}
