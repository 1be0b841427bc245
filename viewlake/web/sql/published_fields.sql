-- The members of every published web message.
WITH converted AS (
    SELECT *, dimension_values AS d,
           list_transform(metric_values, lambda text: CASE
               WHEN regexp_full_match(text, '\s*[+-]?[0-9]+\s*') THEN try_cast(text AS BIGINT)::DOUBLE
               WHEN regexp_full_match(text, '\s*[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                    AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END) AS m
    FROM {{checked_report_rows}}
    WHERE sound
)
SELECT poll_id, report AS report_type, row_no,
       replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS sent_at,
       d[list_position(dimensions, 'pagePath')] AS pagePath,
       d[list_position(dimensions, 'pageTitle')] AS pageTitle,
       d[list_position(dimensions, 'sessionSource')] AS sessionSource,
       d[list_position(dimensions, 'sessionMedium')] AS sessionMedium,
       d[list_position(dimensions, 'deviceCategory')] AS deviceCategory,
       d[list_position(dimensions, 'operatingSystem')] AS operatingSystem,
       d[list_position(dimensions, 'browser')] AS browser,
       d[list_position(dimensions, 'eventName')] AS eventName,
       m[list_position(metrics, 'screenPageViews')] AS screenPageViews,
       m[list_position(metrics, 'activeUsers')] AS activeUsers,
       m[list_position(metrics, 'averageSessionDuration')] AS averageSessionDuration,
       m[list_position(metrics, 'sessions')] AS sessions,
       m[list_position(metrics, 'newUsers')] AS newUsers,
       m[list_position(metrics, 'bounceRate')] AS bounceRate,
       m[list_position(metrics, 'eventCount')] AS eventCount,
       m[list_position(metrics, 'eventCountPerUser')] AS eventCountPerUser,
       m[list_position(metrics, 'userEngagementDuration')] AS userEngagementDuration,
       m[list_position(metrics, 'engagedSessions')] AS engagedSessions,
       m[list_position(metrics, 'scrolledUsers')] AS scrolledUsers
FROM converted
