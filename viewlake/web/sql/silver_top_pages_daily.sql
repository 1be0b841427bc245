WITH pages AS (
    SELECT date, pagePath, sum(screenPageViews) AS views,
           last(pageTitle ORDER BY kafka_timestamp, kafka_partition, kafka_offset, ingested_at) AS pageTitle
    FROM {{web_silver_build}}
    WHERE report_type = 'page_views' AND date IS NOT NULL AND pagePath IS NOT NULL
    GROUP BY date, pagePath
)
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY views DESC, pagePath))::INTEGER AS rank,
       pagePath, pageTitle, views, views / nullif(sum(views) OVER (PARTITION BY date), 0) AS view_share
FROM pages
QUALIFY rank <= 10
