WITH waits AS (
    SELECT kafka_timestamp, (epoch_us(min(ingested_at)) - epoch_us(kafka_timestamp)) / 1e6 AS delay_s
    FROM web_bronze
    GROUP BY kafka_partition, kafka_offset, kafka_timestamp
)
SELECT date_trunc('hour', kafka_timestamp) AS hour_start, count(*) AS messages,
       count(*) FILTER (delay_s > 120) AS delayed_messages, avg(delay_s) AS avg_delay_s, max(delay_s) AS max_delay_s
FROM waits
GROUP BY hour_start
