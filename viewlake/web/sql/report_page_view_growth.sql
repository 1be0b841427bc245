WITH stepped AS (
    SELECT *, screenPageViews - lag(screenPageViews) OVER (
               PARTITION BY poll_day, pagePath, pageTitle ORDER BY fetched_at, poll_id, row_no) AS step
    FROM {{poll_readings}}
    WHERE report_type = 'page_views' AND pagePath IS NOT NULL AND screenPageViews IS NOT NULL
)
SELECT date_trunc('hour', fetched_at) AS hour_start, pagePath, count(*) AS steps,
       sum(step) AS views_gained, count(*) FILTER (step < 0) AS revisions
FROM stepped
WHERE step IS NOT NULL
GROUP BY ALL
