SELECT grouping(period, country, device_category_fr)::INTEGER AS rollup_level, period, country, device_category_fr,
       sum(activeUsers) AS active_users, sum(sessions) AS sessions, sum(screenPageViews) AS page_views,
       count(*) AS silver_rows
FROM {{dated_history}}
GROUP BY CUBE (period, country, device_category_fr)
HAVING count(*) > 0
