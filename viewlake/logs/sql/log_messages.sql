-- Every message of both logs, once, with key and value as text.
SELECT DISTINCT log_name, topic, msg_partition, msg_offset, msg_timestamp,
       decode(msg_key) AS key_text, decode(msg_value) AS value_text
FROM (SELECT 'web' AS log_name, * FROM web_log UNION ALL BY NAME SELECT 'vod' AS log_name, * FROM vod_log)
