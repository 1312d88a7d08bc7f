SELECT object AS payload, casino, game, kafka_partition, kafka_offset FROM {{accepted_messages}}
