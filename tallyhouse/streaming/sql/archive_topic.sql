SELECT kafka_partition, kafka_offset, sent_at, md5(message_value) AS value_md5 FROM game_messages
