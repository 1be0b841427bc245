SELECT row_id, window_start, window_end,
       dimension_values[1] AS date, dimension_values[2] AS pagePath, dimension_values[3] AS deviceCategory,
       dimension_values[4] AS country, dimension_values[5] AS sessionSource, dimension_values[6] AS sessionMedium,
       metric_values[1] AS sessions, metric_values[2] AS activeUsers, metric_values[3] AS newUsers,
       metric_values[4] AS screenPageViews, metric_values[5] AS bounceRate,
       metric_values[6] AS averageSessionDuration, metric_values[7] AS eventCount
FROM {{dated_history_rows}} JOIN {{history_windows}} ON report_day BETWEEN window_start AND window_end
WHERE len(dimension_values) >= 6 AND len(metric_values) >= 7
