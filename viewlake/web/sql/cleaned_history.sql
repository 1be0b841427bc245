-- Every fetch of the history, typed and cleaned, before the latest of each line is chosen.
WITH typed AS (
    SELECT *, list_transform(
        [sessions, screenPageViews, activeUsers, newUsers, eventCount, bounceRate, averageSessionDuration],
        lambda text: CASE WHEN regexp_full_match(text, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                               AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END) AS m
    FROM {{web_history_backfill}}
), bronze AS (
    SELECT 'history' AS report_type, date, pagePath, deviceCategory, country, '' AS city, '' AS eventName,
           sessionSource AS source, sessionMedium AS medium,
           m[1] AS sessions, m[2] AS screenPageViews, m[3] AS activeUsers, m[4] AS newUsers, m[5] AS eventCount,
           m[6] AS bounceRate, m[7] AS averageSessionDuration, row_id
    FROM typed
)
SELECT * EXCLUDE (city, eventName, row_id), row_id
FROM {{cleaned_rows}}
