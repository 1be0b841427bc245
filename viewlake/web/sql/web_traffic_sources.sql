SELECT period, source, medium, sum(sessions) AS sessions, sum(newUsers) AS new_users,
       sum(bounceRate * sessions) / nullif(sum(sessions), 0) AS bounce_rate,
       sum(averageSessionDuration * sessions) / nullif(sum(sessions), 0) AS avg_session_s,
       sum(sessions) / nullif(sum(sum(sessions)) OVER (PARTITION BY period), 0) AS session_share
FROM {{dated_history}}
GROUP BY period, source, medium
