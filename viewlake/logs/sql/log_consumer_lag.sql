SELECT log_name, topic, msg_partition, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset, saved_offset,
       count(*) FILTER (msg_offset >= saved_offset) AS pending,
       min(msg_timestamp) FILTER (msg_offset >= saved_offset) AS oldest_pending,
       CASE WHEN saved_offset > next_offset THEN 'reset'
            WHEN saved_offset > 0 AND saved_offset < first_offset THEN 'expired'
            ELSE 'ok' END AS status
FROM {{messages_with_saved_offset}}
GROUP BY log_name, topic, msg_partition, saved_offset
