-- Each CSV record with the `reason` why it is bad, and whether its file `loads`.
WITH judged AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN list_bool_or([fields[i] IS NULL FOR i IN required]) THEN 'required'
        WHEN count(*) FILTER (fault IS NULL) OVER (PARTITION BY target_table, fields[1]) > 1
            THEN 'repeated_key'
    END AS reason
    FROM {{csv_records}}
)
SELECT *, count(reason) OVER (PARTITION BY target_table, file_name) = 0 AS loads FROM judged
