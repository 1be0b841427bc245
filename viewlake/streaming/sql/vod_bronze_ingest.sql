SELECT table_name, msg_partition AS kafka_partition, msg_offset AS kafka_offset, msg_timestamp AS kafka_timestamp,
       key_text AS kafka_key, value_text AS raw_json, TIMESTAMP '2026-03-01 06:00:00' AS ingested_at,
       2026 AS year, 3 AS month, 1 AS day
FROM {{vod_messages}}
