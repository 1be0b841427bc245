SELECT kafka_partition, kafka_offset, kafka_timestamp, ingested_at, nullif(report_type, '') AS report_type,
       year, month, day,
       count(*) OVER message AS copies, max(ingested_at) OVER message AS last_ingested_at
FROM web_bronze
WINDOW message AS (PARTITION BY kafka_partition, kafka_offset, kafka_timestamp)
QUALIFY row_number() OVER (message ORDER BY ingested_at) = 1
