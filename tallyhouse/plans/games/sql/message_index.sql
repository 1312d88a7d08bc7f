SELECT casino, game, provider, kafka_partition, kafka_offset, sent_at FROM {{decoded_messages}}
