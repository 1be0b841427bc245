SELECT device_category_fr, sum(activeUsers) AS active_users
FROM {{web_silver_build}}
GROUP BY device_category_fr
ORDER BY active_users DESC, device_category_fr
