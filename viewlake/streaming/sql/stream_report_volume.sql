SELECT date_trunc('hour', msg_timestamp) AS hour_start, coalesce(stated_type, 'unknown') AS report_type,
       count(*) AS messages, coalesce(sum(strlen(value_text)), 0)::BIGINT AS value_bytes,
       max(msg_timestamp) AS last_message_at
FROM {{web_messages}}
GROUP BY ALL
