WITH unread AS (
    SELECT *, min(msg_offset) OVER (PARTITION BY msg_partition) AS slice_start
    FROM {{messages_with_saved_offset}}
    WHERE log_name = 'web' AND topic = 'web.events' AND msg_offset >= saved_offset
)
SELECT msg_partition AS kafka_partition, msg_offset AS kafka_offset, msg_timestamp AS kafka_timestamp,
       key_text AS kafka_key, value_text AS raw_json, slice_start,
       max(msg_offset) OVER (PARTITION BY msg_partition) + 1 AS next_offset
FROM unread
WHERE msg_offset < slice_start + 50000
