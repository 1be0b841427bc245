WITH checked(topic, member) AS (
    VALUES ('vod-watchings', 'watched_s'), ('vod-users', 'country'), ('vod-contents', 'title'),
           ('vod-user-subscriptions', 'auto_renew')
), copies AS (
    SELECT topic, id, coalesce(json_extract(doc, '/' || member)::VARCHAR, 'null') AS copied
    FROM {{vod_message_ids}} JOIN checked USING (topic)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY topic, id ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
), originals AS (
    SELECT topic, id, coalesce(value::VARCHAR, 'null') AS original
    FROM (SELECT 'vod-watchings' AS topic, id, to_json(watched_s) AS value FROM vod_watchings
          UNION ALL SELECT 'vod-users', id, to_json(country) FROM vod_users
          UNION ALL SELECT 'vod-contents', id, to_json(title) FROM vod_contents
          UNION ALL SELECT 'vod-user-subscriptions', id, to_json(auto_renew) FROM vod_user_subscriptions)
)
SELECT topic, count(original) AS source_rows,
       count(*) FILTER (original = copied) AS matching, count(*) FILTER (original <> copied) AS stale,
       count(original) FILTER (copied IS NULL) AS never_sent, count(copied) FILTER (original IS NULL) AS log_only
FROM checked LEFT JOIN (SELECT * FROM originals FULL JOIN copies USING (topic, id)) USING (topic)
GROUP BY topic
