SELECT m.*, coalesce(try_cast(regexp_extract(s.saved_text, '^\s*([0-9]{1,18})\s*$', 1) AS BIGINT), 0) AS saved_offset
FROM {{log_messages}} m
LEFT JOIN saved_offsets s USING (topic, msg_partition)
