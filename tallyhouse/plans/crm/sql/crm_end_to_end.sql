WITH loaded AS MATERIALIZED (FROM {{checked_csv_records}} WHERE loads),
accounts(account, subsidiary_of) AS (
    SELECT fields[1], fields[7] FROM loaded WHERE target_table = 'accounts'
),
products(product, series) AS (
    SELECT fields[1], fields[2] FROM loaded WHERE target_table = 'products'
),
sales_teams(sales_agent, regional_office) AS (
    SELECT fields[1], fields[3] FROM loaded WHERE target_table = 'sales_teams'
),
deals(opportunity_id, sales_agent, product, account, deal_stage, close_value) AS (
    SELECT fields[1], fields[2], fields[3], fields[4], fields[5], fields[8]::DECIMAL(14, 2)
    FROM loaded WHERE target_table = 'deals'
)
FROM {{all_reports}}
