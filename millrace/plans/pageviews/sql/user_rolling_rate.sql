SELECT DISTINCT user_id, ts, count(*) OVER recent AS view_count, count(DISTINCT browser) OVER recent AS browser_count
FROM pageviews
WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW recent AS (PARTITION BY user_id ORDER BY ts RANGE INTERVAL 10 SECOND PRECEDING)
