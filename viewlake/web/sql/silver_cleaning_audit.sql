WITH bronze AS (SELECT *, web_bronze AS was FROM web_bronze), fates AS (
    SELECT list_transform(
               list_zip([was.report_type, was.source, was.country, was.city, was.deviceCategory, was.eventName,
                         was.pagePath],
                        [report_type, source, country, city, deviceCategory, eventName, pagePath]),
               lambda v: CASE WHEN v[1] IS NULL THEN 'was_null' WHEN v[2] IS NULL THEN 'nulled'
                              WHEN v[1] <> v[2] THEN 'changed' ELSE 'unchanged' END)
           || list_transform(
               list_zip([was.sessions, was.screenPageViews, was.activeUsers, was.newUsers, was.eventCount,
                         was.bounceRate, was.averageSessionDuration],
                        [sessions, screenPageViews, activeUsers, newUsers, eventCount, bounceRate,
                         averageSessionDuration]),
               lambda v: CASE WHEN v[1] IS NULL THEN 'was_null' WHEN v[1] <> v[2] THEN 'changed'
                              ELSE 'unchanged' END) AS fate
    FROM {{cleaned_rows}}
), audited AS (
    SELECT unnest(['report_type', 'source', 'country', 'city', 'deviceCategory', 'eventName', 'pagePath',
                   'sessions', 'screenPageViews', 'activeUsers', 'newUsers', 'eventCount', 'bounceRate',
                   'averageSessionDuration']) AS column_name,
           unnest(range(1, 15)) AS place
)
SELECT column_name,
       count(*) FILTER (fate[place] = 'was_null') AS was_null, count(*) FILTER (fate[place] = 'nulled') AS nulled,
       count(*) FILTER (fate[place] = 'changed') AS changed, count(*) FILTER (fate[place] = 'unchanged') AS unchanged
FROM audited LEFT JOIN fates ON place <= len(fate)
GROUP BY column_name
