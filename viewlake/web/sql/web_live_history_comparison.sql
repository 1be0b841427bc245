WITH live AS (
    SELECT try_strptime(date, '%Y%m%d')::DATE AS report_day, device_category_fr, sum(screenPageViews) AS live_views
    FROM {{web_silver_build}}
    WHERE report_type = 'page_views' AND regexp_full_match(date, '[0-9]{8}') AND report_day IS NOT NULL
    GROUP BY ALL
), history AS (
    SELECT report_day, device_category_fr, sum(screenPageViews) AS history_views FROM {{dated_history}} GROUP BY ALL
)
SELECT report_day, device_category_fr, live_views, history_views, live_views - history_views AS difference,
       CASE WHEN live_views IS NULL THEN 'history' WHEN history_views IS NULL THEN 'live' ELSE 'both' END AS found_in,
       coalesce(history_views, live_views) AS best_views
FROM live FULL JOIN history USING (report_day, device_category_fr)
