SELECT log_name, topic, msg_timestamp::DATE AS sent_day, count(*) AS deliveries,
       count(DISTINCT (msg_partition, msg_offset)) AS messages,
       count(DISTINCT (msg_partition, msg_offset)) FILTER (msg_key IS NULL) AS keyless_messages,
       count(DISTINCT (msg_partition, msg_offset)) FILTER (coalesce(octet_length(msg_value), 0) = 0) AS empty_messages,
       1 - messages / deliveries AS repeat_share
FROM (SELECT 'web' AS log_name, * FROM web_log UNION ALL BY NAME SELECT 'vod' AS log_name, * FROM vod_log)
GROUP BY log_name, topic, sent_day
