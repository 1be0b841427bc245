WITH texts AS (
    SELECT report, metric, regexp_replace(metric_values[list_position(metrics, metric)], '^\s+|\s+$', '', 'g') AS text
    FROM (SELECT *, unnest(metrics) AS metric FROM report_rows JOIN {{live_reports}} USING (report))
), kinds AS (
    SELECT *, CASE
        WHEN text IS NULL THEN 'missing'
        WHEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN regexp_full_match(text, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(text AS DOUBLE)) THEN 'float'
        ELSE 'invalid' END AS kind
    FROM texts
)
SELECT report, metric,
       count(*) FILTER (kind = 'integer') AS integers, count(*) FILTER (kind = 'float') AS floats,
       count(*) FILTER (kind = 'invalid') AS invalid, count(*) FILTER (kind = 'missing') AS missing,
       min(try_cast(text AS DOUBLE)) FILTER (kind IN ('integer', 'float')) AS min_value,
       max(try_cast(text AS DOUBLE)) FILTER (kind IN ('integer', 'float')) AS max_value
FROM kinds
GROUP BY report, metric
