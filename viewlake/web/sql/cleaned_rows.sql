-- The silver rules, short of deduplication, applied to a "bronze" that the enclosing statement defines.
-- Casting a double's text to a decimal rounds its shortest form half up.
WITH cleaned AS (
    SELECT * REPLACE (
        lower(trim(report_type, ' ')) AS report_type,
        nullif(date, '') AS date,
        lower(trim(source, ' ')) AS source,
        lower(trim(deviceCategory, ' ')) AS deviceCategory,
        nullif(nullif(trim(country, ' '), '(not set)'), '') AS country,
        nullif(nullif(trim(city, ' '), '(not set)'), '') AS city,
        nullif(nullif(lower(trim(eventName, ' ')), '(not set)'), '') AS eventName,
        nullif(nullif(nullif(pagePath, '(not set)'), ''), '(none)') AS pagePath,
        coalesce(try_cast(sessions::VARCHAR AS DECIMAL(15, 2))::DOUBLE, sessions, 0) AS sessions,
        coalesce(try_cast(screenPageViews::VARCHAR AS DECIMAL(15, 2))::DOUBLE, screenPageViews, 0) AS screenPageViews,
        coalesce(try_cast(activeUsers::VARCHAR AS DECIMAL(15, 2))::DOUBLE, activeUsers, 0) AS activeUsers,
        coalesce(try_cast(newUsers::VARCHAR AS DECIMAL(15, 2))::DOUBLE, newUsers, 0) AS newUsers,
        coalesce(try_cast(eventCount::VARCHAR AS DECIMAL(15, 2))::DOUBLE, eventCount, 0) AS eventCount,
        coalesce(try_cast(bounceRate::VARCHAR AS DECIMAL(15, 4))::DOUBLE, bounceRate, 0) AS bounceRate,
        coalesce(try_cast(averageSessionDuration::VARCHAR AS DECIMAL(15, 2))::DOUBLE, averageSessionDuration, 0)
            AS averageSessionDuration)
    FROM bronze
    WHERE trim(report_type, ' ') <> ''
)
SELECT *,
       CASE deviceCategory WHEN 'mobile' THEN 'Mobile' WHEN 'desktop' THEN 'Desktop'
                           WHEN 'tablet' THEN 'Tablette' ELSE 'Autre' END AS device_category_fr,
       newUsers > 0 AS is_new_user,
       coalesce(try_cast((bounceRate * 100)::VARCHAR AS DECIMAL(15, 2))::DOUBLE, bounceRate * 100) AS bounce_rate_pct,
       coalesce(try_cast((averageSessionDuration / 60)::VARCHAR AS DECIMAL(15, 2))::DOUBLE,
                averageSessionDuration / 60) AS avg_session_duration_min
FROM cleaned
