WITH periods AS (
    SELECT 'history' AS dataset, window_start AS period_start, window_end AS period_end,
           'history/' || window_start || '_' || window_end || '/data.parquet' AS own_file
    FROM {{history_windows}}
    UNION ALL
    SELECT 'stats', month::DATE, last_day(month), 'stats/stats_' || strftime(month, '%Y-%m') || '.json'
    FROM generate_series(DATE '2024-01-01', DATE '2026-03-01', INTERVAL 1 MONTH) months(month)
), listed AS (
    SELECT *, own_file IN (SELECT file_path FROM landed_files) AS is_present FROM periods
), written AS (
    SELECT 'history' AS dataset, window_start AS period_start, row_id AS id, false AS is_present
    FROM {{web_history_backfill}}
    UNION ALL
    SELECT 'stats', date_trunc('month', created_at)::DATE, id, false FROM vod_watchings
)
SELECT dataset, period_start, period_end,
       CASE WHEN is_present THEN 'present' WHEN count(id) = 0 THEN 'empty'
            WHEN period_end >= DATE '2026-03-01' THEN 'open' ELSE 'landed' END AS status,
       count(id) AS rows_written, min(id) AS min_id, max(id) AS max_id
FROM listed LEFT JOIN written USING (dataset, period_start, is_present)
GROUP BY dataset, period_start, period_end, is_present
