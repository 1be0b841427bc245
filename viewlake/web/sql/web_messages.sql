-- The messages of the web topic, with their report type if it is non-blank text.
SELECT *, CASE WHEN json_type(doc, '$.report_type') = 'VARCHAR'
               THEN nullif(lower(trim(doc ->> '$.report_type', ' ')), '') END AS stated_type
FROM {{log_objects}}
WHERE log_name = 'web' AND topic = 'web.events'
