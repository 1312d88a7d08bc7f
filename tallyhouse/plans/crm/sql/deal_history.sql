WITH moments AS (
    SELECT *, (sales_agent, product, account, deal_stage, engage_date, close_date, close_value)
        AS content
    FROM {{complete_changes}}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY opportunity_id, changed_at)
),
versions AS (
    FROM moments
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY opportunity_id ORDER BY changed_at
    )
)
SELECT * EXCLUDE (change_id, changed_at, content),
       row_number() OVER in_time AS version_no,
       changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY opportunity_id ORDER BY changed_at)
