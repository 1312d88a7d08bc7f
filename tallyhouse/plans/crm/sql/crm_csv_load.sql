SELECT target_table, file_name, count(line_no) AS records, count(reason) AS bad_records,
       count(*) FILTER (loads) AS loaded_rows,
       sum(CASE WHEN loads THEN fields[list_position(kinds, 'money')]::DECIMAL(14, 2) END)
           ::DECIMAL(24, 2) AS amount
FROM (SELECT DISTINCT target_table, file_name FROM crm_csv_lines)
LEFT JOIN {{checked_csv_records}} USING (target_table, file_name)
GROUP BY target_table, file_name
