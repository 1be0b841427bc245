SELECT poll_day, pagePath, userEngagementDuration AS engagement_s, engagedSessions AS engaged_sessions,
       scrolledUsers AS scrolled_users, engagement_s / nullif(engaged_sessions, 0) AS seconds_per_session,
       count(*) OVER (PARTITION BY poll_day, pagePath) AS readings
FROM {{poll_readings}}
WHERE report_type = 'content_engagement' AND pagePath NOT IN ('', '(not set)', '(none)')
QUALIFY row_number() OVER (PARTITION BY poll_day, pagePath ORDER BY fetched_at DESC, poll_id DESC, row_no DESC) = 1
