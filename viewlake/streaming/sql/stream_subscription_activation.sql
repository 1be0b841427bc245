SELECT t.id AS term_id, t.user_id, t.created_at AS purchased_at, count(w.id) AS watchings,
       min(w.created_at) AS first_watched_at
FROM vod_user_subscriptions t
LEFT JOIN vod_watchings w
       ON w.user_id = t.user_id AND w.created_at >= t.created_at AND w.created_at < t.created_at + INTERVAL 24 HOUR
WHERE t.previous_id IS NULL AND t.user_id IS NOT NULL AND t.created_at IS NOT NULL
GROUP BY t.id, t.user_id, t.created_at
