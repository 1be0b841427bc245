WITH pointers AS (
    SELECT 'vod_watchings.user_id' AS reference_name, user_id AS value, user_id IN (SELECT id FROM vod_users) AS found
    FROM vod_watchings
    UNION ALL
    SELECT 'vod_watchings.content_id', content_id, content_id IN (SELECT id FROM vod_contents) FROM vod_watchings
    UNION ALL
    SELECT 'vod_user_subscriptions.user_id', user_id, user_id IN (SELECT id FROM vod_users)
    FROM vod_user_subscriptions
    UNION ALL
    SELECT 'vod_user_subscriptions.previous_id', previous_id, previous_id IN (SELECT id FROM vod_user_subscriptions)
    FROM vod_user_subscriptions
    UNION ALL
    SELECT 'vod_contents.category_id', category_id, category_id IN (SELECT category_id FROM {{category_closure}})
    FROM vod_contents
), counted AS (
    SELECT reference_name, value, value IS NOT NULL AND NOT found AS orphan, count(*) AS times
    FROM pointers GROUP BY ALL
), checks(reference_name) AS (
    VALUES ('vod_watchings.user_id'), ('vod_watchings.content_id'), ('vod_user_subscriptions.user_id'),
           ('vod_user_subscriptions.previous_id'), ('vod_contents.category_id')
)
SELECT reference_name, coalesce(sum(times), 0)::BIGINT AS checked_rows,
       coalesce(sum(times) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(times) FILTER (orphan), 0)::BIGINT AS orphan_rows,
       count(*) FILTER (orphan) AS orphan_values,
       first(value ORDER BY times DESC, value) FILTER (orphan) AS worst_value
FROM checks LEFT JOIN counted USING (reference_name)
GROUP BY reference_name
