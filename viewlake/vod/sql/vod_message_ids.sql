-- The same, with the members that name rows, each null unless it is a JSON integer within 64 bits.
SELECT *,
       CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT' THEN try_cast(doc ->> '$.id' AS BIGINT) END AS id,
       CASE WHEN json_type(doc, '$.user_id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.user_id' AS BIGINT) END AS user_id,
       CASE WHEN json_type(doc, '$.content_id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.content_id' AS BIGINT) END AS content_id
FROM {{vod_messages}}
