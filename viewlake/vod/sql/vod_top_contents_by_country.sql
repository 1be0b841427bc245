WITH audience AS (
    SELECT w.period, trim(u.country, ' ') AS country, w.content_id, c.title,
           count(DISTINCT w.user_id) AS viewers, sum(w.seconds)::BIGINT AS watched_s
    FROM {{labelled_watchings}} w
    JOIN vod_users u ON u.id = w.user_id
    JOIN vod_contents c ON c.id = w.content_id
    GROUP BY ALL
)
SELECT period, country,
       (row_number() OVER (PARTITION BY period, country ORDER BY viewers DESC, watched_s DESC, content_id))::INTEGER
           AS rank,
       content_id, title, viewers, watched_s
FROM audience
WHERE period IS NOT NULL AND country NOT IN ('', '(not set)')
QUALIFY rank <= 10
