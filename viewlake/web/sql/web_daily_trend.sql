SELECT *,
       CASE WHEN report_day >= DATE '2024-05-07' THEN avg(sessions) OVER (series ROWS 6 PRECEDING) END AS avg_7d,
       sessions / nullif(lag(sessions, 7) OVER series, 0) - 1 AS week_change,
       sum(sessions) OVER (PARTITION BY device_category_fr, last_day(report_day) ORDER BY report_day) AS month_to_date
FROM {{daily_sessions}}
WINDOW series AS (PARTITION BY device_category_fr ORDER BY report_day)
