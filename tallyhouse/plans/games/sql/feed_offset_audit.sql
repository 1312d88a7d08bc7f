WITH steps AS (
    SELECT kafka_partition, kafka_offset,
           kafka_offset - lag(kafka_offset) OVER in_log - 1 AS skipped,
           epoch_us(max(sent_at) OVER in_log) - epoch_us(sent_at) AS lateness
    FROM game_messages
    WINDOW in_log AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
)
SELECT kafka_partition, count(*) AS messages, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset, count(*) FILTER (skipped > 0) AS gaps,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (lateness > 0) AS late_messages, max(lateness) // 1000 AS max_lateness_ms
FROM steps
GROUP BY kafka_partition
