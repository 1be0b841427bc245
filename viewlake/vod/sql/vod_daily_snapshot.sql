SELECT table_name, created_at::DATE AS snapshot_date, id, created_at, filled_columns
FROM {{table_rows}}
WHERE table_name <> 'user_subscriptions' AND created_at::DATE = DATE '2026-02-28'
