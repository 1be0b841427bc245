-- Each dumped message as the spot check reads it back, without its JSON text.
WITH dumped AS (
    SELECT 'vod-watchings' AS topic, id, 9 AS members, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts, created_at,
           NULL::DATE AS day, progress_pct::DOUBLE AS decimal_value, origin AS text_value FROM vod_watchings
    UNION ALL
    SELECT 'vod-users', id, 7, [UNPACK(COLUMNS(*)::VARCHAR)], created_at, birth_date, NULL, display_name FROM vod_users
    UNION ALL
    SELECT 'vod-contents', id, 11, [UNPACK(COLUMNS(*)::VARCHAR)], created_at, NULL, NULL, title FROM vod_contents
    UNION ALL
    SELECT 'vod-user-subscriptions', id, 9, [UNPACK(COLUMNS(*)::VARCHAR)], created_at, start_date, amount, NULL
    FROM vod_user_subscriptions
    UNION ALL
    SELECT 'vod-categories',
           row_number() OVER (ORDER BY child_id NULLS FIRST, parent_id NULLS FIRST, created_at NULLS FIRST) - 1,
           3, [UNPACK(COLUMNS(*)::VARCHAR)], created_at, NULL, NULL, NULL
    FROM vod_category_category
)
SELECT topic, id::VARCHAR AS msg_key, members, (members - list_count(texts))::INTEGER AS null_members,
       replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS created_at_text,
       day::VARCHAR AS date_text, decimal_value, text_value
FROM dumped
