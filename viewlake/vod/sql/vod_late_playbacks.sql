WITH days AS (
    SELECT created_at::DATE AS watch_day,
           min(min(id)) OVER (ORDER BY watch_day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_day_opened_by
    FROM vod_watchings
    WHERE created_at IS NOT NULL
    GROUP BY watch_day
)
SELECT watch_day, count(*) AS playbacks, count(*) FILTER (id > next_day_opened_by) AS late_playbacks,
       late_playbacks / playbacks AS late_share
FROM vod_watchings JOIN days ON created_at::DATE = watch_day
GROUP BY watch_day
