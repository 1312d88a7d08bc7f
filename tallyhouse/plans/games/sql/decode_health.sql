SELECT kafka_partition, count(*) AS messages, count(object) AS objects, count(casino) AS with_casino
FROM {{decoded_messages}}
GROUP BY kafka_partition
