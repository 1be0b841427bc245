WITH latest AS (
    SELECT * FROM {{poll_readings}}
    WHERE report_type = 'device_info'
    QUALIFY row_number() OVER (PARTITION BY poll_day, lower(trim(deviceCategory, ' ')), operatingSystem, browser
                               ORDER BY fetched_at DESC, poll_id DESC, row_no DESC) = 1
), platforms AS (
    SELECT poll_day, operatingSystem, browser,
           coalesce(sum(activeUsers), 0) AS active_users, coalesce(sum(sessions), 0) AS sessions
    FROM latest GROUP BY ALL
)
SELECT *, active_users / nullif(sum(active_users) OVER (PARTITION BY poll_day), 0) AS user_share
FROM platforms
