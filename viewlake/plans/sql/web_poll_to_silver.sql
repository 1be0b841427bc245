WITH sent AS (
    SELECT p.*, list_transform(['sessions', 'screenPageViews', 'activeUsers', 'newUsers', 'eventCount'],
               lambda name: try_cast(
                   regexp_extract(r.metric_values[list_position(r.metrics, name)], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT
               )) AS counts
    FROM {{poll_readings}} p
    JOIN {{checked_report_rows}} r ON (r.poll_id, r.report, r.row_no) = (p.poll_id, p.report_type, p.row_no)
), bronze AS (
    SELECT report_type, strftime(fetched_at, '%Y%m%d') AS date, pagePath, pageTitle, deviceCategory, eventName,
           sessionSource AS source, sessionMedium AS medium,
           counts[1] AS sessions, counts[2] AS screenPageViews, counts[3] AS activeUsers, counts[4] AS newUsers,
           counts[5] AS eventCount, bounceRate, averageSessionDuration,
           '' AS country, '' AS city, fetched_at, poll_id, row_no
    FROM sent
)
SELECT * EXCLUDE (country, city, fetched_at, poll_id, row_no), poll_id
FROM {{cleaned_rows}}
QUALIFY row_number() OVER (
    PARTITION BY report_type, date, pagePath, pageTitle, deviceCategory, eventName, source, medium
    ORDER BY fetched_at DESC, poll_id DESC, row_no DESC) = 1
