SELECT date, eventName,
       coalesce(sum(eventCount) FILTER (device_category_fr = 'Mobile'), 0) AS mobile_events,
       coalesce(sum(eventCount) FILTER (device_category_fr = 'Desktop'), 0) AS desktop_events,
       coalesce(sum(eventCount) FILTER (device_category_fr = 'Tablette'), 0) AS tablet_events,
       coalesce(sum(eventCount) FILTER (device_category_fr = 'Autre'), 0) AS other_events,
       sum(eventCount) AS total_events,
       sum(eventCount) / nullif(sum(sum(eventCount)) OVER (PARTITION BY date), 0) AS day_share
FROM {{web_silver_build}}
WHERE report_type = 'events' AND eventName IS NOT NULL
GROUP BY date, eventName
