WITH history AS {{dated_history}}, grid AS (
    SELECT country, unnest((SELECT list(DISTINCT report_day) FROM history)) AS report_day
    FROM (SELECT DISTINCT country FROM history WHERE country IS NOT NULL)
), series AS (
    SELECT country, weekday(report_day) AS weekday, report_day - DATE '2026-03-01' AS x, coalesce(sum(sessions), 0) AS y
    FROM grid LEFT JOIN history USING (country, report_day)
    GROUP BY country, report_day
), weekdays AS (
    SELECT country, weekday,
           sum(regr_sxy(y, x)) OVER in_country / nullif(sum(regr_sxx(y, x)) OVER in_country, 0) AS trend,
           avg(y) - trend * avg(x) AS level
    FROM series
    GROUP BY country, weekday
    WINDOW in_country AS (PARTITION BY country)
    QUALIFY count(*) OVER in_country = 7 AND trend IS NOT NULL
), errors AS (
    SELECT country, sqrt(avg((y - level - trend * x) ^ 2)) AS spread
    FROM series JOIN weekdays USING (country, weekday)
    GROUP BY country
)
SELECT country, DATE '2026-03-01' + x::INTEGER AS forecast_day,
       if(level + trend * x > 1e-6, level + trend * x, 0) AS forecast,
       if(abs(trend) > 1e-6, trend, 0) AS slope, if(spread > 1e-6, spread, 0) AS rmse
FROM range(28) horizon(x)
JOIN weekdays ON weekday = weekday(DATE '2026-03-01' + x::INTEGER)
JOIN errors USING (country)
