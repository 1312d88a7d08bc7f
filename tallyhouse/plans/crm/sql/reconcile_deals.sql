WITH staged AS (
    FROM deal_changes
    WHERE opportunity_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY opportunity_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
compared AS (
    SELECT opportunity_id, l.opportunity_id IS NULL AS is_new, r.change_id IS NULL AS is_untouched,
           concat_ws(',',
               CASE WHEN l.sales_agent IS DISTINCT FROM r.sales_agent THEN 'sales_agent' END,
               CASE WHEN l.product IS DISTINCT FROM r.product THEN 'product' END,
               CASE WHEN l.account IS DISTINCT FROM r.account THEN 'account' END,
               CASE WHEN l.deal_stage IS DISTINCT FROM r.deal_stage THEN 'deal_stage' END,
               CASE WHEN l.engage_date IS DISTINCT FROM r.engage_date THEN 'engage_date' END,
               CASE WHEN l.close_date IS DISTINCT FROM r.close_date THEN 'close_date' END,
               CASE WHEN l.close_value IS DISTINCT FROM r.close_value THEN 'close_value' END
           ) AS unequal
    FROM deals AS l FULL JOIN staged AS r USING (opportunity_id)
)
SELECT opportunity_id,
       CASE WHEN is_untouched THEN 'only_left' WHEN is_new THEN 'only_right'
            WHEN unequal = '' THEN 'same' ELSE 'different'
       END AS outcome,
       CASE WHEN outcome = 'different' THEN unequal END AS differing_columns
FROM compared
