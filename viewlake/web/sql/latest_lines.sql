-- The latest cleaned row of each report line of the enclosing statement's "bronze".
SELECT report_type, date, pagePath, pageTitle, country, city, deviceCategory, eventName, source, medium,
       sessions, screenPageViews, activeUsers, newUsers, eventCount, bounceRate, averageSessionDuration,
       device_category_fr, is_new_user, bounce_rate_pct, avg_session_duration_min,
       kafka_timestamp, kafka_partition, kafka_offset, kafka_key, ingested_at, year, month, day
FROM {{cleaned_rows}}
QUALIFY row_number() OVER (
    PARTITION BY report_type, date, pagePath, country, city, deviceCategory, eventName
    ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC, ingested_at DESC) = 1
