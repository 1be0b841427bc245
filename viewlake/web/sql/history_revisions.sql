WITH lines AS (
    SELECT date, count(*) AS fetches, arg_min(sessions, row_id) AS at_first, arg_max(sessions, row_id) AS at_last
    FROM {{cleaned_history}}
    GROUP BY date, pagePath, deviceCategory, country, source, medium
)
SELECT strftime(strptime(date, '%Y%m%d'), '%Y-%m') AS period, count(*) AS report_lines,
       count(*) FILTER (fetches > 1) AS refetched_lines, count(*) FILTER (at_first <> at_last) AS revised_lines,
       sum(at_first) AS first_sessions, sum(at_last) AS latest_sessions
FROM lines
GROUP BY period
