SELECT period, count(w.id) AS source_rows, modified_at AS landed_at,
       CASE WHEN modified_at IS NOT NULL THEN 'present' WHEN source_rows = 0 THEN 'empty' ELSE 'missing' END AS status
FROM (SELECT strftime(first_day, '%Y-%m') AS period
      FROM generate_series(DATE '2024-01-01', DATE '2026-03-01', INTERVAL 1 MONTH) months(first_day))
LEFT JOIN landed_files ON file_path = 'stats/stats_' || period || '.json'
LEFT JOIN vod_watchings w ON strftime(w.created_at, '%Y-%m') = period
GROUP BY period, modified_at
