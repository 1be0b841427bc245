WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, device_id FROM vod_watchings WHERE user_id IS NOT NULL
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM uses
    UNION
    SELECT other.user_id, r.origin
    FROM (SELECT DISTINCT origin, device_id FROM reached JOIN uses USING (user_id)) r JOIN uses other USING (device_id)
    WHERE other.user_id > r.origin
), members AS (
    SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id
), sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT device_id) AS group_devices
    FROM members JOIN uses USING (user_id)
    GROUP BY group_id
)
SELECT user_id, group_id, group_users, group_devices FROM members JOIN sizes USING (group_id)
