WITH activity AS (
    SELECT DISTINCT user_id, created_at::DATE AS day, min(created_at::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM vod_watchings
), calendar AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-02-28', INTERVAL 1 DAY))::DATE AS watch_day
)
SELECT watch_day, count(DISTINCT user_id) FILTER (day = watch_day) AS viewers_1d,
       count(DISTINCT user_id) FILTER (day > watch_day - 7) AS viewers_7d, count(DISTINCT user_id) AS viewers_30d,
       count(DISTINCT user_id) FILTER (first_day = watch_day) AS new_viewers,
       viewers_1d / nullif(viewers_30d, 0) AS stickiness
FROM calendar LEFT JOIN activity ON day BETWEEN watch_day - 29 AND watch_day
GROUP BY watch_day
