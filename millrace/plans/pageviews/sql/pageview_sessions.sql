WITH flagged AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 10 MINUTE, true) AS opens
    FROM pageviews
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT
    user_id,
    min(ts) AS session_start,
    max(ts) AS last_view,
    count(*) AS view_count,
    count(DISTINCT browser) AS browser_count
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM flagged)
GROUP BY user_id, session_no
