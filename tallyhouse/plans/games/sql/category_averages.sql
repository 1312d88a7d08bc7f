SELECT game_category, count(*) AS event_count, avg(rtp) AS avg_rtp, avg(max_win) AS avg_max_win
FROM {{accepted_messages}}
GROUP BY game_category
