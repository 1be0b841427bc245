WITH playbacks AS (
    SELECT *, created_at + to_seconds(seconds) AS ended_at
    FROM {{labelled_watchings}}
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), openings AS (
    SELECT DISTINCT user_id, created_at AS session_start
    FROM playbacks p
    WHERE NOT EXISTS (SELECT 1 FROM playbacks earlier
                      WHERE earlier.user_id = p.user_id AND earlier.created_at < p.created_at
                        AND earlier.ended_at + INTERVAL 1800 SECOND >= p.created_at)
)
SELECT p.user_id, session_start, max(ended_at) AS session_end, count(*) AS watchings, sum(seconds)::BIGINT AS watched_s
FROM playbacks p ASOF JOIN openings o ON o.user_id = p.user_id AND p.created_at >= o.session_start
GROUP BY p.user_id, session_start
