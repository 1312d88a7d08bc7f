SELECT game_category, count(*) AS detail_rows, count(*) AS distinct_messages,
       sum(kafka_offset)::DECIMAL(38, 0) AS offset_sum
FROM {{accepted_messages}}
GROUP BY game_category
