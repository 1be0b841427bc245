-- The rows of the four video tables that have an id, with their number of non-null columns.
SELECT table_name, id, created_at, list_count(texts)::INTEGER AS filled_columns
FROM (
    SELECT 'watchings' AS table_name, id, created_at, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM vod_watchings
    UNION ALL SELECT 'contents', id, created_at, [UNPACK(COLUMNS(*)::VARCHAR)] FROM vod_contents
    UNION ALL SELECT 'users', id, created_at, [UNPACK(COLUMNS(*)::VARCHAR)] FROM vod_users
    UNION ALL SELECT 'user_subscriptions', id, created_at, [UNPACK(COLUMNS(*)::VARCHAR)] FROM vod_user_subscriptions
)
