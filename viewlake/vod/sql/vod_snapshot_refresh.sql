WITH landed AS (
    SELECT split_part(file_path, '/', 2) AS table_name, try_cast(split_part(file_path, '/', 3) AS DATE) AS snapshot_date
    FROM landed_files
    WHERE regexp_full_match(file_path, 'snapshots/(watchings|contents|users)/\d{4}-\d\d-\d\d/data\.parquet')
      AND snapshot_date IS NOT NULL
), stored AS (
    SELECT 'watchings' AS table_name, * FROM snapshot_watchings
    UNION ALL BY NAME SELECT 'contents' AS table_name, * FROM snapshot_contents
    UNION ALL BY NAME SELECT 'users' AS table_name, * FROM snapshot_users
), source AS (
    SELECT 'watchings' AS table_name, *, created_at::DATE AS snapshot_date FROM vod_watchings
    UNION ALL BY NAME SELECT 'contents' AS table_name, *, created_at::DATE AS snapshot_date FROM vod_contents
    UNION ALL BY NAME SELECT 'users' AS table_name, *, created_at::DATE AS snapshot_date FROM vod_users
), compared AS (
    FROM (SELECT table_name, snapshot_date, id, to_json(stored)::VARCHAR AS old FROM stored)
    FULL JOIN (SELECT table_name, snapshot_date, id, to_json(source)::VARCHAR AS new FROM source)
    USING (table_name, snapshot_date, id)
)
SELECT table_name, snapshot_date, count(old) AS rows_before, count(new) FILTER (old IS NULL) AS late_rows,
       count(old) FILTER (new IS NULL) AS removed_rows, count(*) FILTER (old <> new) AS changed_rows,
       count(new) AS rows_after,
       CASE WHEN late_rows + removed_rows + changed_rows = 0 THEN 'fresh'
            WHEN rows_after = 0 THEN 'emptied' ELSE 'refreshed' END AS status
FROM landed LEFT JOIN compared USING (table_name, snapshot_date)
GROUP BY table_name, snapshot_date
