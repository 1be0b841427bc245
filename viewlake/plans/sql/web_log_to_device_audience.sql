SELECT device_category_fr, count(*) AS silver_rows, sum(activeUsers) AS active_users,
       count(*) FILTER (is_new_user) AS new_user_rows
FROM {{stream_silver_upsert}}
GROUP BY device_category_fr
ORDER BY active_users DESC, device_category_fr
