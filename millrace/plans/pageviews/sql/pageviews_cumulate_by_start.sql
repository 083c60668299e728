WITH marks AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, proc_time) AS window_start, unnest([5, 10, 15]) AS mark FROM pageviews
)
SELECT window_start, count(url) AS cnt_url
FROM marks
WHERE proc_time < window_start + to_seconds(mark)
GROUP BY ALL
