WITH candidates AS (
    SELECT * EXCLUDE (kafka_key, ingested_at, year, month, day), true AS is_stored FROM {{web_silver_build}}
    UNION ALL
    SELECT *, false FROM {{stream_silver_upsert}}
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept' WHEN count(*) OVER line = 2 THEN 'updated' ELSE 'inserted' END AS merge_action
FROM candidates
WINDOW line AS (PARTITION BY report_type, date, pagePath, country, city, deviceCategory, eventName)
QUALIFY row_number() OVER (
    line ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC, is_stored DESC) = 1
