WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS topic_objects
    FROM {{log_objects}}
    WHERE log_name = 'vod' AND doc IS NOT NULL
), members AS (
    SELECT *, unnest(list_distinct(json_keys(doc))) AS field FROM objects
)
SELECT topic, field,
       CASE WHEN json_type(doc, '/' || field) = 'VARCHAR' THEN 'string'
            WHEN json_type(doc, '/' || field) IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT')
            THEN lower(json_type(doc, '/' || field))
            WHEN regexp_full_match(json_extract_string(doc, '/' || field), '-?[0-9]+') THEN 'integer'
            ELSE 'float' END AS json_type,
       count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
       count(*) / any_value(topic_objects) AS share
FROM members
GROUP BY 1, 2, 3
