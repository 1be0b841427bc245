WITH above AS (
    SELECT category_id, ancestor_id FROM {{category_closure}}
    UNION
    SELECT category_id, category_id FROM vod_contents WHERE category_id IS NOT NULL
)
SELECT ancestor_id AS category_id, count(DISTINCT c.id) AS contents, count(w.id) AS watchings,
       count(DISTINCT w.user_id) AS viewers, coalesce(sum(w.seconds), 0)::BIGINT AS watched_s
FROM above
LEFT JOIN vod_contents c USING (category_id)
LEFT JOIN {{labelled_watchings}} w ON w.content_id = c.id
GROUP BY ancestor_id
