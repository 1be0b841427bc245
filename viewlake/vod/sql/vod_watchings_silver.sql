WITH timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(doc ->> '$.created_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                   THEN try_cast(doc ->> '$.created_at' AS TIMESTAMP) END AS created_at
    FROM {{vod_message_ids}}
    WHERE topic = 'vod-watchings'
)
SELECT id, user_id, content_id,
       CASE WHEN json_type(doc, '$.watched_s') = 'UBIGINT'
            THEN try_cast(doc ->> '$.watched_s' AS BIGINT) END AS watched_s,
       CASE WHEN json_type(doc, '$.progress_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.progress_pct')::DOUBLE END AS progress_pct,
       CASE lower(trim(doc ->> '$.device_type', ' ')) WHEN 'mobile' THEN 'Mobile' WHEN 'desktop' THEN 'Desktop'
            WHEN 'tablet' THEN 'Tablette' ELSE 'Autre' END AS device_category_fr,
       created_at, strftime(created_at, '%Y-%m') AS period
FROM timed
WHERE id IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
