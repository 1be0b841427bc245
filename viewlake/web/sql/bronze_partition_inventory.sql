SELECT year, month, day, nullif(report_type, '') AS report_type, count(*) AS row_count,
       count(DISTINCT (kafka_partition, kafka_offset, kafka_timestamp)) AS messages,
       min(kafka_timestamp) AS first_message_at, max(kafka_timestamp) AS last_message_at,
       count(*) FILTER (ingested_at::DATE > kafka_timestamp::DATE) AS late_rows
FROM web_bronze
GROUP BY 1, 2, 3, 4
