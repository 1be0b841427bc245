SELECT table_name, kafka_partition, kafka_offset, kafka_timestamp, kafka_key, raw_json, ingested_at, year, month, day,
       count(*) OVER message AS copies, max(ingested_at) OVER message AS last_ingested_at
FROM vod_bronze
WHERE table_name IN ('watchings', 'users', 'profiles', 'contents', 'subscriptions', 'user_subscriptions', 'programs',
                     'categories', 'user_fav', 'user_like')
WINDOW message AS (PARTITION BY table_name, kafka_partition, kafka_offset, kafka_timestamp)
QUALIFY row_number() OVER (message ORDER BY ingested_at) = 1
