SELECT (seq_no % 12)::INT AS kafka_partition, seq_no // 12 AS kafka_offset, message_key,
       casino, game
FROM {{numbered_catalog}}
