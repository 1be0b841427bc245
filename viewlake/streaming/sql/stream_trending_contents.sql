SELECT week_end, (row_number() OVER (PARTITION BY week_end ORDER BY count(*) DESC, content_id))::INTEGER AS rank,
       content_id, count(*) AS watchings
FROM (SELECT content_id, created_at::DATE + unnest([0, 1, 2, 3, 4, 5, 6]) AS week_end FROM vod_watchings)
WHERE content_id IS NOT NULL AND week_end IS NOT NULL
GROUP BY week_end, content_id
QUALIFY rank <= 10
