WITH placed AS (
    SELECT url,
           coalesce(ts > lag(ts) OVER trail + INTERVAL 10 MINUTE, true) AS enters,
           coalesce(lead(ts) OVER trail > ts + INTERVAL 10 MINUTE, true) AS leaves
    FROM pageviews
    WHERE user_id IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL
    WINDOW trail AS (PARTITION BY user_id ORDER BY ts, proc_time, url)
)
SELECT url, count(*) AS view_count, count(*) FILTER (enters) AS entries, count(*) FILTER (leaves) AS exits,
       count(*) FILTER (enters AND leaves) AS bounces, bounces / nullif(entries, 0) AS bounce_rate
FROM placed
GROUP BY url
