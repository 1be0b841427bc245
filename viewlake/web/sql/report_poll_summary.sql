SELECT poll_id, min(fetched_at) AS started_at,
       (count(DISTINCT report) FILTER (sound))::INTEGER AS reports_sent,
       (count(DISTINCT report) FILTER (NOT sound))::INTEGER AS reports_failed,
       5 - reports_sent - reports_failed AS reports_empty,
       count(*) FILTER (sound) AS messages_sent,
       count(*) FILTER (NOT sound) AS rows_withheld,
       count(*) FILTER (sound IS NULL) AS rows_ignored
FROM {{checked_report_rows}}
GROUP BY poll_id
