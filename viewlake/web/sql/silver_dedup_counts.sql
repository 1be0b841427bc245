WITH bronze AS (SELECT * FROM web_bronze), lines AS (
    SELECT count(*) AS line_rows
    FROM {{cleaned_rows}}
    GROUP BY report_type, date, pagePath, country, city, deviceCategory, eventName
)
SELECT (SELECT count(*) FROM bronze) AS bronze_rows,
       (SELECT count(*) FROM bronze WHERE coalesce(trim(report_type, ' '), '') = '') AS dropped_rows,
       coalesce(sum(line_rows), 0)::BIGINT AS rows_before, count(*) AS rows_after,
       rows_before - rows_after AS rows_removed, coalesce(max(line_rows), 0) AS largest_group
FROM lines
