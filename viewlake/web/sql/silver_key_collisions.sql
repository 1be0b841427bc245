WITH bronze AS (SELECT * FROM web_bronze), keyed AS (
    SELECT *, [date, pagePath, country, city, deviceCategory, eventName] AS line,
           [source, medium, pageTitle] AS extra,
           (kafka_timestamp, kafka_partition, kafka_offset, ingested_at) AS recency
    FROM {{cleaned_rows}}
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY report_type, line ORDER BY recency DESC) = 1 AS wins,
           row_number() OVER (PARTITION BY report_type, line, extra ORDER BY recency DESC) = 1 AS wins_full,
           count(DISTINCT extra) OVER (PARTITION BY report_type, line) > 1 AS collides
    FROM keyed
)
SELECT report_type, count(*) FILTER (wins) AS default_rows, count(*) FILTER (wins_full) AS full_rows,
       count(*) FILTER (wins AND collides) AS colliding_keys,
       sum(sessions) FILTER (wins) AS default_sessions, sum(sessions) FILTER (wins_full) AS full_sessions,
       sum(activeUsers) FILTER (wins) AS default_active_users,
       sum(activeUsers) FILTER (wins_full) AS full_active_users
FROM marked
GROUP BY report_type
