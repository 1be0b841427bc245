SELECT *, sent_at::TIMESTAMP AS fetched_at, sent_at::TIMESTAMP::DATE AS poll_day
FROM {{published_fields}}
