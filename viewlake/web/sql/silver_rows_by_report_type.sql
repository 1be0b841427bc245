SELECT report_type, count(*) AS silver_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM {{web_silver_build}}
GROUP BY report_type
ORDER BY silver_rows DESC, report_type
