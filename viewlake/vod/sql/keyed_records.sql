SELECT * FROM {{vod_messages}}
WHERE topic <> 'vod-categories' AND key_text IS NOT NULL AND doc IS NOT NULL
