WITH terms AS (
    FROM vod_user_subscriptions WHERE amount IS NOT NULL AND created_at IS NOT NULL
), shares AS (
    SELECT t.id, c.program_id, sum(w.watched_s) / sum(sum(w.watched_s)) OVER (PARTITION BY t.id) AS share
    FROM terms t
    JOIN vod_watchings w ON w.user_id = t.user_id AND w.created_at::DATE >= t.start_date
                        AND (t.end_date IS NULL OR w.created_at::DATE <= t.end_date)
    JOIN vod_contents c ON c.id = w.content_id
    WHERE w.watched_s > 0 AND c.program_id IS NOT NULL
    GROUP BY t.id, c.program_id
)
SELECT strftime(created_at, '%Y-%m') AS period, program_id, count(*) AS terms,
       sum(greatest(amount, 0)::DOUBLE * coalesce(share, 1)) AS gross,
       sum(greatest(-amount, 0)::DOUBLE * coalesce(share, 1)) AS refunds
FROM terms LEFT JOIN shares USING (id)
GROUP BY period, program_id
