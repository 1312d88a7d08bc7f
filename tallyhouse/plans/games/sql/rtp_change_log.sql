SELECT kafka_partition, kafka_offset, casino, game, sent_at,
       lag(rtp) OVER (PARTITION BY casino, game ORDER BY sent_at, kafka_partition, kafka_offset)
           AS old_rtp,
       rtp AS new_rtp
FROM {{typed_messages}}
WHERE casino IS NOT NULL AND game IS NOT NULL AND isfinite(rtp)
QUALIFY old_rtp <> new_rtp
