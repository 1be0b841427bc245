WITH objects AS (
    SELECT coalesce(stated_type, 'unknown') AS report_type, doc,
           ['report_type', 'date', 'pagePath', 'pageTitle', 'country', 'city', 'deviceCategory', 'eventName',
            'source', 'medium', 'sessions', 'screenPageViews', 'activeUsers', 'newUsers', 'eventCount',
            'bounceRate', 'averageSessionDuration'] AS kept
    FROM {{web_messages}}
    WHERE doc IS NOT NULL
), fields AS (
    SELECT DISTINCT report_type, unnest(json_keys(doc) || kept) AS field FROM objects
)
SELECT report_type, field, count(*) AS messages,
       count(*) FILTER (list_contains(json_keys(doc), field)) AS sent,
       count(*) FILTER (json_type(doc, '/' || field) <> 'NULL') AS filled,
       CASE WHEN NOT list_contains(any_value(kept), field) THEN 'dropped'
            WHEN sent = 0 THEN 'never_sent' ELSE 'kept' END AS status
FROM fields JOIN objects USING (report_type)
GROUP BY report_type, field
