-- The messages of the ten table topics.
SELECT *, replace(topic[5:], '-', '_') AS table_name
FROM {{log_objects}}
WHERE log_name = 'vod' AND topic IN (
    'vod-watchings', 'vod-users', 'vod-profiles', 'vod-contents', 'vod-subscriptions',
    'vod-user-subscriptions', 'vod-programs', 'vod-categories', 'vod-user-fav', 'vod-user-like')
