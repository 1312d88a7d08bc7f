SELECT * EXCLUDE (changed_at)
FROM (FROM deals UNION ALL BY NAME FROM {{complete_changes}})
QUALIFY row_number() OVER (
    PARTITION BY opportunity_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
