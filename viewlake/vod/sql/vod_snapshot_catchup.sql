WITH expected AS (
    SELECT table_name,
           unnest(generate_series(DATE '2026-01-01', DATE '2026-02-28', INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM (VALUES ('watchings'), ('contents'), ('users')) names(table_name)
)
SELECT table_name, snapshot_date, count(id) AS rows_written, min(id) AS min_id, max(id) AS max_id,
       CASE WHEN rows_written = 0 THEN 'empty' ELSE 'written' END AS status
FROM expected
LEFT JOIN (SELECT *, created_at::DATE AS snapshot_date FROM {{table_rows}}) USING (table_name, snapshot_date)
WHERE concat('snapshots/', table_name, '/', snapshot_date, '/data.parquet') NOT IN (SELECT file_path FROM landed_files)
GROUP BY table_name, snapshot_date
