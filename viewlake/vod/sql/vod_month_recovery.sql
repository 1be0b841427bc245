SELECT strftime(created_at, '%Y-%m') AS period, id, user_id, content_id, device_id, device_type, origin, watched_s,
       progress_pct::DOUBLE AS progress_pct,
       replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS created_at
FROM vod_watchings
WHERE period BETWEEN '2024-01' AND '2026-03'
  AND 'stats/stats_' || period || '.json' NOT IN (SELECT file_path FROM landed_files)
