WITH readable AS MATERIALIZED (
    FROM {{csv_records}}
    WHERE target_table = 'accounts'
    QUALIFY count(fault) OVER (PARTITION BY file_name) = 0
)
SELECT fields[1] AS account, fields[2] AS sector, fields[3]::INT AS year_established,
       fields[4]::DECIMAL(14, 2) AS revenue, fields[5]::INT AS employees,
       fields[6] AS office_location, fields[7] AS subsidiary_of
FROM readable
