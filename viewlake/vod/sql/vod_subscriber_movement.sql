WITH subscribed AS (
    SELECT DISTINCT user_id, month
    FROM (SELECT *,
                 unnest(generate_series(date_trunc('month', start_date), DATE '2026-02-01', INTERVAL 1 MONTH)) AS month
          FROM vod_user_subscriptions)
    WHERE user_id IS NOT NULL AND last_day(month) <= coalesce(end_date, DATE '9999-12-31')
), states AS (
    SELECT user_id, month, present, was_present, min(month) OVER (PARTITION BY user_id) = month AS is_first
    FROM (SELECT *, true AS present FROM subscribed)
    FULL JOIN (SELECT user_id, month + INTERVAL 1 MONTH AS month, true AS was_present FROM subscribed)
    USING (user_id, month)
)
SELECT strftime(month, '%Y-%m') AS period, count(present) AS subscribers, count(*) FILTER (is_first) AS first_time,
       count(present) FILTER (was_present IS NULL AND NOT is_first) AS regained,
       count(was_present) FILTER (present IS NULL) AS lost, lost / nullif(count(was_present), 0) AS churn_rate
FROM generate_series(DATE '2024-01-01', DATE '2026-02-01', INTERVAL 1 MONTH) calendar(month)
LEFT JOIN states USING (month)
GROUP BY month
