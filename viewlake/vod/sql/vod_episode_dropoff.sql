WITH episodes AS (
    SELECT program_id, episode_no,
           lead(episode_no) OVER (PARTITION BY program_id ORDER BY episode_no) AS next_episode_no
    FROM vod_contents
    WHERE program_id IS NOT NULL AND episode_no IS NOT NULL
    GROUP BY program_id, episode_no
), plays AS (
    SELECT c.program_id, c.episode_no, w.user_id, w.created_at
    FROM vod_watchings w JOIN vod_contents c ON c.id = w.content_id
    WHERE w.created_at IS NOT NULL
)
SELECT e.program_id, e.episode_no, e.next_episode_no, count(DISTINCT this.user_id) AS viewers,
       CASE WHEN e.next_episode_no IS NOT NULL THEN count(DISTINCT later.user_id) END AS continued,
       continued / nullif(viewers, 0) AS continue_rate
FROM episodes e
LEFT JOIN plays this ON this.program_id = e.program_id AND this.episode_no = e.episode_no
LEFT JOIN plays later ON later.program_id = e.program_id AND later.episode_no = e.next_episode_no
                     AND later.user_id = this.user_id AND later.created_at > this.created_at
GROUP BY e.program_id, e.episode_no, e.next_episode_no
