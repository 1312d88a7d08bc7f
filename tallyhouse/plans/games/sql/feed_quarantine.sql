SELECT kafka_partition, kafka_offset,
       CASE WHEN message_value IS NULL THEN 'no_value'
            WHEN object IS NULL THEN 'not_an_object'
            WHEN casino IS NULL THEN 'no_casino'
            WHEN rtp IS NULL THEN 'no_rtp'
            WHEN rtp < 96 THEN 'low_rtp'
            WHEN game_category IS NULL THEN 'no_category'
       END AS reason,
       octet_length(message_value)::INT AS value_bytes
FROM {{typed_messages}}
WHERE reason IS NOT NULL
