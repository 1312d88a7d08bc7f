WITH fields AS (
    SELECT sent_at, entry.key AS field_name, entry.type AS kind, entry.value::VARCHAR AS spelling
    FROM {{message_objects}}, json_each(object) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY kafka_partition, kafka_offset, entry.key)
)
SELECT field_name,
       field_name IN (SELECT column_name FROM (DESCRIBE game_catalog) WHERE column_name <> 'row_no')
           AS declared,
       count(*) AS messages, count(*) FILTER (kind = 'NULL') AS null_values,
       count(*) FILTER (spelling = '""') AS empty_values,
       min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM fields
GROUP BY field_name
