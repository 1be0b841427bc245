SELECT window_no, window_start, window_end, count(row_id) AS source_rows,
       count(DISTINCT report_day)::INTEGER AS days_with_rows, source_rows > 100000 AS over_limit,
       CASE WHEN concat('history/', window_start, '_', window_end, '/data.parquet')
                 IN (SELECT file_path FROM landed_files) THEN 'landed'
            WHEN source_rows = 0 THEN 'empty' ELSE 'to_fetch' END AS status
FROM {{history_windows}} LEFT JOIN {{dated_history_rows}} ON report_day BETWEEN window_start AND window_end
GROUP BY window_no, window_start, window_end
