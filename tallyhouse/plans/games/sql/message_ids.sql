SELECT (kafka_partition::BIGINT << 48) + kafka_offset + 1 AS id, kafka_partition, kafka_offset
FROM {{accepted_messages}}
