SELECT game_category, count(*) AS event_count, avg(rtp) AS avg_rtp, avg(max_win) AS avg_max_win,
       count(max_win) AS max_win_count
FROM {{accepted_messages}}
GROUP BY game_category
