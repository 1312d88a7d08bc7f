SELECT casino, count(*) AS events, count(DISTINCT sent_at::DATE) AS active_days,
       count(DISTINCT game) AS games
FROM {{accepted_messages}}
GROUP BY casino
