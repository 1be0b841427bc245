WITH daily AS {{daily_sessions}}, baselines AS (
    SELECT today.report_day, today.device_category_fr, today.sessions,
           median(earlier.sessions) AS expected, mad(earlier.sessions) AS spread
    FROM daily today
    JOIN daily earlier ON earlier.device_category_fr = today.device_category_fr
                      AND today.report_day - earlier.report_day IN (7, 14, 21, 28, 35, 42, 49, 56)
    WHERE today.report_day >= DATE '2024-06-26'
    GROUP BY ALL
)
SELECT *, (sessions - expected) / (1.4826 * nullif(spread, 0)) AS score,
       CASE WHEN score > 3.5 THEN 'spike' WHEN score < -3.5 THEN 'drop' ELSE 'normal' END AS verdict
FROM baselines
