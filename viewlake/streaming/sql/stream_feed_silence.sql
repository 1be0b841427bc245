SELECT msg_timestamp AS silent_from, lead(msg_timestamp) OVER (ORDER BY msg_timestamp) AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_s
FROM {{web_messages}}
GROUP BY msg_timestamp
QUALIFY silent_s > 600
