SELECT (row_number() OVER (ORDER BY sum(activeUsers) DESC, country))::INTEGER AS rank,
       country, sum(activeUsers) AS active_users
FROM {{web_silver_build}}
WHERE country IS NOT NULL
GROUP BY country
ORDER BY rank
LIMIT 10
