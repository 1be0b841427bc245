SELECT * FROM (VALUES
    ('page_views', ['pagePath', 'pageTitle'], ['screenPageViews', 'activeUsers', 'averageSessionDuration']),
    ('user_traffic', ['sessionSource', 'sessionMedium'], ['sessions', 'newUsers', 'bounceRate']),
    ('device_info', ['deviceCategory', 'operatingSystem', 'browser'], ['activeUsers', 'sessions']),
    ('events', ['eventName'], ['eventCount', 'eventCountPerUser']),
    ('content_engagement', ['pagePath'], ['userEngagementDuration', 'engagedSessions', 'scrolledUsers'])
) reports(report, dimensions, metrics)
