WITH checked AS (
    SELECT *, list_filter(
        ['activeUsers', 'averageSessionDuration', 'bounceRate', 'eventCount', 'newUsers',
         'screenPageViews', 'sessions'],
        lambda name: json_type(doc, '$.' || name) <> 'NULL' AND NOT CASE
            WHEN name IN ('averageSessionDuration', 'bounceRate')
            THEN json_type(doc, '$.' || name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            ELSE json_type(doc, '$.' || name) IN ('BIGINT', 'UBIGINT')
                 AND try_cast(json_extract_string(doc, '$.' || name) AS BIGINT) IS NOT NULL END) AS bad
    FROM {{web_messages}}
), judged AS (
    SELECT *, CASE WHEN coalesce(value_text, '') = '' THEN 'empty'
                   WHEN doc IS NULL THEN 'not_object'
                   WHEN stated_type IS NULL THEN 'no_report_type'
                   WHEN stated_type NOT IN (SELECT report FROM {{live_reports}}) THEN 'unknown_report'
                   WHEN len(bad) > 0 THEN 'bad_metric' END AS reason
    FROM checked
)
SELECT msg_partition, msg_offset, reason,
       CASE WHEN reason = 'bad_metric' THEN array_to_string(bad, ',') END AS bad_fields, value_text AS raw_json
FROM judged
WHERE reason IS NOT NULL
