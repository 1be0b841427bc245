SELECT w.id, w.user_id, w.content_id, w.created_at, w.period, w.seconds AS watched_s,
       c.program_id, c.kind, c.is_premium, nullif(nullif(trim(u.country, ' '), ''), '(not set)') AS country,
       w.device_category_fr, t.id AS term_id, t.subscription_id
FROM {{labelled_watchings}} w
LEFT JOIN vod_contents c ON c.id = w.content_id
LEFT JOIN vod_users u ON u.id = w.user_id
LEFT JOIN vod_user_subscriptions t
       ON t.user_id = w.user_id AND w.watch_day BETWEEN t.start_date AND coalesce(t.end_date, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY t.start_date DESC, t.id DESC) = 1
