WITH page_side AS (
    SELECT period, content_id, sum(screenPageViews) AS views
    FROM {{dated_history}}
    JOIN (SELECT slug, min(id) AS content_id FROM vod_contents GROUP BY slug) ON pagePath = '/watch/' || slug
    GROUP BY ALL
), play_side AS (
    SELECT strftime(created_at, '%Y-%m') AS period, content_id, count(*) AS plays
    FROM vod_watchings
    WHERE content_id IN (SELECT id FROM vod_contents)
      AND created_at::DATE BETWEEN DATE '2024-05-01' AND DATE '2026-02-28'
    GROUP BY ALL
)
SELECT period, content_id, coalesce(views, 0) AS page_views, coalesce(plays, 0) AS watchings,
       watchings / nullif(page_views, 0) AS watchings_per_view
FROM page_side FULL JOIN play_side USING (period, content_id)
