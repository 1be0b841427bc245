WITH expected AS (
    SELECT id AS user_id, strftime(created_at, '%Y-%m') AS cohort, created_at AS joined_at,
           unnest(range(date_diff('month', created_at, TIMESTAMP '2026-02-28') + 1))::INTEGER AS months_since
    FROM vod_users
)
SELECT cohort, months_since, count(DISTINCT e.user_id) AS cohort_size, count(DISTINCT w.user_id) AS active_users,
       active_users / cohort_size AS retention
FROM expected e
LEFT JOIN {{labelled_watchings}} w
       ON w.user_id = e.user_id AND w.period = strftime(joined_at + to_months(months_since), '%Y-%m')
GROUP BY cohort, months_since
