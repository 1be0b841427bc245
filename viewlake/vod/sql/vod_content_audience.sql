SELECT c.id AS content_id, c.title, count(w.id) AS watchings,
       count(w.id) FILTER (w.user_id IS NULL) AS anonymous_watchings, count(DISTINCT w.user_id) AS viewers,
       coalesce(sum(w.seconds), 0)::BIGINT AS watched_s, avg(w.progress_pct::DOUBLE) AS avg_progress_pct,
       max(w.created_at) AS last_watched_at
FROM vod_contents c LEFT JOIN {{labelled_watchings}} w ON w.content_id = c.id
GROUP BY c.id, c.title
