WITH history AS {{dated_history}}, grid AS (
    SELECT device_category_fr,
           unnest(generate_series(DATE '2024-05-01', DATE '2026-02-28', INTERVAL 1 DAY))::DATE AS report_day
    FROM (SELECT DISTINCT device_category_fr FROM history)
)
SELECT report_day, device_category_fr, coalesce(sum(sessions), 0) AS sessions
FROM grid LEFT JOIN history USING (report_day, device_category_fr)
GROUP BY ALL
