SELECT * EXCLUDE (table_name) FROM {{analyze_tables}} WHERE table_name = 'accounts'
