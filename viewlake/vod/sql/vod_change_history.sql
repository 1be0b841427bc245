WITH flagged AS (
    SELECT *, value_text IS DISTINCT FROM lag(value_text) OVER in_order AS changes, row_number() OVER in_order AS place
    FROM {{keyed_records}}
    WINDOW in_order AS (PARTITION BY table_name, key_text ORDER BY msg_timestamp, msg_partition, msg_offset)
), numbered AS (
    SELECT *, (count_if(changes) OVER (PARTITION BY table_name, key_text ORDER BY place))::INTEGER AS version_no
    FROM flagged
)
SELECT table_name, key_text AS record_key, version_no, value_text AS raw_json, count(*) AS sightings,
       min(msg_timestamp) AS valid_from,
       lead(min(msg_timestamp)) OVER (PARTITION BY table_name, key_text ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current
FROM numbered
GROUP BY table_name, key_text, version_no, value_text
