SELECT table_name, key_text AS record_key, value_text AS raw_json, msg_timestamp, msg_partition, msg_offset,
       count(*) OVER record AS versions
FROM {{keyed_records}}
WINDOW record AS (PARTITION BY table_name, key_text)
QUALIFY row_number() OVER (record ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
