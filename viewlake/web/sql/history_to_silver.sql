SELECT *
FROM {{cleaned_history}}
QUALIFY row_id = max(row_id) OVER (PARTITION BY date, pagePath, deviceCategory, country, source, medium)
