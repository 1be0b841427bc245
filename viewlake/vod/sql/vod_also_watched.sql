WITH seen AS (
    SELECT user_id, content_id, count(*) OVER (PARTITION BY content_id) AS viewers
    FROM vod_watchings
    WHERE user_id IS NOT NULL AND content_id IS NOT NULL
    GROUP BY user_id, content_id
)
SELECT a.content_id,
       (row_number() OVER (PARTITION BY a.content_id ORDER BY count(*) DESC, b.content_id))::INTEGER AS rank,
       b.content_id AS other_content_id, count(*) AS shared_viewers,
       count(*) / (a.viewers + b.viewers - count(*)) AS overlap
FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.content_id <> b.content_id
GROUP BY a.content_id, b.content_id, a.viewers, b.viewers
QUALIFY rank <= 10
