WITH marks AS (
    SELECT url, user_id, date_trunc('hour', ts) AS window_start, unnest(range(minute(ts) + 1, 61)) AS mark
    FROM pageviews
    WHERE ts IS NOT NULL
)
SELECT
    window_start,
    window_start + to_minutes(mark) AS window_end,
    count(url) AS cnt_url,
    count(DISTINCT user_id) AS user_count
FROM marks
GROUP BY ALL
