WITH tops AS (
    SELECT account, arg_max(above, depth) AS top, max(depth) AS depth
    FROM {{ownership_paths}}
    GROUP BY account
)
SELECT tops.account,
       CASE WHEN top_row.subsidiary_of IS NULL THEN top END AS ultimate_parent,
       CASE WHEN top_row.subsidiary_of IS NULL THEN depth END AS depth,
       CASE WHEN top_row.account IS NULL THEN 'unknown_parent'
            WHEN top_row.subsidiary_of IS NULL THEN 'root'
            ELSE 'cycle'
       END AS chain_end
FROM tops LEFT JOIN accounts AS top_row ON top_row.account = top
