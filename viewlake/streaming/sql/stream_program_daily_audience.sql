SELECT watch_day, program_id, count(*) AS watchings, count(*) FILTER (user_id IS NULL) AS anonymous_watchings,
       sum(seconds)::BIGINT AS watched_s
FROM {{labelled_watchings}} w LEFT JOIN vod_contents c ON c.id = w.content_id
WHERE watch_day IS NOT NULL
GROUP BY watch_day, program_id
