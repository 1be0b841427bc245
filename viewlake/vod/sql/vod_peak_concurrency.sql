WITH playbacks AS (
    SELECT created_at AS begins, created_at + to_seconds(watched_s) AS ends
    FROM vod_watchings
    WHERE created_at IS NOT NULL AND watched_s > 0
), pieces AS (
    SELECT midnight::DATE AS watch_day, greatest(begins, midnight) AS begins, ends
    FROM (SELECT *, unnest(range(begins::DATE::TIMESTAMP, ends, INTERVAL 1 DAY)) AS midnight FROM playbacks)
), levels AS (
    SELECT watch_day, instant, count(*) FILTER (begins <= instant AND instant < ends) AS playing, count(*) AS playbacks
    FROM (SELECT DISTINCT watch_day, begins AS instant FROM pieces) JOIN pieces USING (watch_day)
    GROUP BY watch_day, instant
)
SELECT watch_day, playing AS peak_playbacks, instant AS peak_at, playbacks
FROM levels
QUALIFY row_number() OVER (PARTITION BY watch_day ORDER BY playing DESC, instant) = 1
