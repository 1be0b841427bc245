SELECT log_name, topic, msg_partition,
       msg_offset + 1 AS first_lost, lead(msg_offset) OVER in_order - 1 AS last_lost,
       last_lost - first_lost + 1 AS lost,
       msg_timestamp AS time_before, lead(msg_timestamp) OVER in_order AS time_after
FROM {{log_messages}}
WINDOW in_order AS (PARTITION BY log_name, topic, msg_partition ORDER BY msg_offset)
QUALIFY lost > 0
