SELECT game_category, count(*) AS detail_rows, count(*) AS distinct_messages,
       count(*) AS distinct_ids, count(*) AS aggregated_events
FROM {{accepted_messages}}
GROUP BY game_category
