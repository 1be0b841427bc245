-- Report rows with their field names and "sound": whether their whole response is; null if unknown.
SELECT *, bool_and(coalesce(len(dimension_values), 0) >= len(dimensions)
                   AND coalesce(len(metric_values), 0) >= len(metrics))
          OVER (PARTITION BY poll_id, report) AS sound
FROM report_rows LEFT JOIN {{live_reports}} USING (report)
