SELECT w.id, w.user_id, w.content_id, w.created_at,
       CASE WHEN w.user_id IS NULL THEN 'anonymous' WHEN bool_or(t.end_date < w.watch_day) THEN 'lapsed'
            ELSE 'not_subscribed' END AS reason,
       (w.watch_day - max(t.end_date) FILTER (t.end_date < w.watch_day))::INTEGER AS days_lapsed
FROM {{labelled_watchings}} w
JOIN vod_contents c ON c.id = w.content_id AND c.is_premium
LEFT JOIN vod_user_subscriptions t ON t.user_id = w.user_id AND t.start_date <= coalesce(t.end_date, t.start_date)
WHERE w.created_at IS NOT NULL
GROUP BY w.id, w.user_id, w.content_id, w.created_at, w.watch_day
HAVING count(*) FILTER (w.watch_day BETWEEN t.start_date AND coalesce(t.end_date, w.watch_day)) = 0
