WITH reactions AS (
    SELECT content_id, user_id, bool_or(topic = 'vod-user-like') AS liked, bool_or(topic = 'vod-user-fav') AS favoured
    FROM {{vod_message_ids}}
    WHERE topic IN ('vod-user-like', 'vod-user-fav') AND user_id IS NOT NULL AND content_id IS NOT NULL
    GROUP BY ALL
)
SELECT content_id, title, count(*) FILTER (liked) AS likes, count(*) FILTER (favoured) AS favourites,
       count(*) FILTER (liked AND favoured) AS liked_and_favourite,
       count(*) FILTER (liked AND EXISTS (
           SELECT 1 FROM vod_watchings w WHERE w.user_id = r.user_id AND w.content_id = r.content_id
       )) AS likes_by_viewers
FROM reactions r LEFT JOIN vod_contents c ON c.id = r.content_id
GROUP BY content_id, title
