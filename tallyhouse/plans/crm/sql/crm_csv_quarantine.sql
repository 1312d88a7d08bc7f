SELECT file_name, line_no, target_table, reason, line_text
FROM {{checked_csv_records}}
WHERE reason IS NOT NULL
