-- Playbacks with their day, month, device label and seconds, null or negative counting 0.
SELECT *, created_at::DATE AS watch_day, strftime(created_at, '%Y-%m') AS period, greatest(watched_s, 0) AS seconds,
       CASE lower(trim(device_type, ' ')) WHEN 'mobile' THEN 'Mobile' WHEN 'desktop' THEN 'Desktop'
            WHEN 'tablet' THEN 'Tablette' ELSE 'Autre' END AS device_category_fr
FROM vod_watchings
