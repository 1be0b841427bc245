WITH numbers AS (
    SELECT *,
           list_transform(['sessions', 'screenPageViews', 'activeUsers', 'newUsers', 'eventCount'],
               lambda name: CASE WHEN json_type(doc, '/' || name) LIKE '%BIGINT'
                                 THEN try_cast(json_extract_string(doc, '/' || name) AS BIGINT) END) AS counts,
           list_transform(['bounceRate', 'averageSessionDuration'],
               lambda name: CASE WHEN json_type(doc, '/' || name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                 THEN json_extract_string(doc, '/' || name)::DOUBLE END) AS rates
    FROM {{web_messages}}
)
SELECT msg_partition AS kafka_partition, msg_offset AS kafka_offset, msg_timestamp AS kafka_timestamp,
       key_text AS kafka_key, TIMESTAMP '2026-03-01 06:00:00' AS ingested_at,
       nullif(coalesce(doc ->> '$.report_type', 'unknown'), '') AS report_type, doc ->> '$.date' AS date,
       doc ->> '$.pagePath' AS pagePath, doc ->> '$.pageTitle' AS pageTitle, doc ->> '$.country' AS country,
       doc ->> '$.city' AS city, doc ->> '$.deviceCategory' AS deviceCategory, doc ->> '$.eventName' AS eventName,
       doc ->> '$.source' AS source, doc ->> '$.medium' AS medium,
       counts[1] AS sessions, counts[2] AS screenPageViews, counts[3] AS activeUsers, counts[4] AS newUsers,
       counts[5] AS eventCount, rates[1] AS bounceRate, rates[2] AS averageSessionDuration,
       2026 AS year, 3 AS month, 1 AS day
FROM numbers
