SELECT kafka_partition, * EXCLUDE (kafka_partition, sent_at, message_key, message_value, object)
FROM {{decoded_messages}}
