SELECT id, min(id) OVER (PARTITION BY user_id, device_id, content_id, created_at) AS original_id,
       user_id, device_id, content_id, created_at, watched_s
FROM vod_watchings
WHERE created_at IS NOT NULL AND coalesce(user_id, device_id) IS NOT NULL
QUALIFY id <> original_id
