SELECT *, CASE WHEN regexp_full_match(dimension_values[1], '[0-9]{8}')
               THEN try_strptime(dimension_values[1], '%Y%m%d')::DATE END AS report_day
FROM history_rows
