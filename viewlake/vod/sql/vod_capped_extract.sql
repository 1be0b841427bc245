SELECT table_name, id, created_at, row_number() OVER (PARTITION BY table_name ORDER BY id) - 1 AS position,
       count(*) OVER (PARTITION BY table_name) AS source_rows, source_rows > 50000 AS truncated
FROM {{table_rows}}
QUALIFY position < 50000
