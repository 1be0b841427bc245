WITH personal AS (
    SELECT *, CASE WHEN json_valid(raw_json) AND regexp_matches(raw_json, '^\s*\{')
                   THEN json_extract(raw_json, if(table_name = 'users', '$.id', '$.user_id')) END AS member
    FROM vod_bronze
    WHERE table_name IN ('users', 'profiles', 'watchings', 'user_subscriptions', 'user_fav', 'user_like')
), owned AS (
    SELECT *, CASE WHEN json_type(member) IN ('BIGINT', 'UBIGINT')
                     OR json_type(member) = 'VARCHAR' AND regexp_full_match(member ->> '$', '[0-9]{1,18}')
                   THEN try_cast(member ->> '$' AS BIGINT) END AS stated,
           CASE WHEN table_name = 'users' AND regexp_full_match(kafka_key, '[0-9]{1,18}') THEN kafka_key END AS keyed,
           coalesce(stated, keyed::BIGINT) AS owner
    FROM personal
), judged AS (
    SELECT *, owner IS NOT NULL AND owner NOT IN (SELECT id FROM vod_users) AS is_erased FROM owned
)
SELECT table_name, year, month, day, count(*) AS rows_before, count(*) FILTER (is_erased) AS rows_erased,
       count(DISTINCT owner) FILTER (is_erased) AS accounts_erased,
       count(*) FILTER (owner IS NULL) AS rows_without_owner, rows_before - rows_erased AS rows_after
FROM judged
GROUP BY table_name, year, month, day
