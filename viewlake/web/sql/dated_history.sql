SELECT *, strptime(date, '%Y%m%d')::DATE AS report_day, strftime(report_day, '%Y-%m') AS period
FROM {{history_to_silver}}
