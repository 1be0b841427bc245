WITH profiles AS (
    SELECT user_id, count(DISTINCT id) AS profiles FROM {{vod_message_ids}} WHERE topic = 'vod-profiles' GROUP BY ALL
), viewing AS (
    SELECT user_id, count(*) AS watchings, sum(seconds) AS seconds, max(created_at) AS last_watched_at
    FROM {{labelled_watchings}} GROUP BY ALL
), favourites AS (
    SELECT user_id, content_id FROM vod_watchings WHERE content_id IS NOT NULL GROUP BY user_id, content_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, content_id) = 1
), spending AS (
    SELECT user_id, count(*) AS terms, sum(amount) AS amount FROM vod_user_subscriptions GROUP BY ALL
)
SELECT user_id, coalesce(profiles, 0) AS profiles, coalesce(watchings, 0) AS watchings,
       coalesce(seconds, 0)::BIGINT AS watched_s, last_watched_at, content_id AS top_content_id,
       coalesce(terms, 0) AS terms, coalesce(amount, 0)::DECIMAL(20, 2) AS net_amount
FROM (SELECT id AS user_id FROM vod_users)
LEFT JOIN profiles USING (user_id) LEFT JOIN viewing USING (user_id)
LEFT JOIN favourites USING (user_id) LEFT JOIN spending USING (user_id)
