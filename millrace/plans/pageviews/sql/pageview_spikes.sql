WITH counts AS (
    SELECT url, time_bucket(INTERVAL 5 SECOND, ts) AS window_start, count(*) AS cnt
    FROM pageviews
    WHERE url IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT c.url, c.window_start, c.cnt, coalesce(sum(earlier.cnt), 0)::BIGINT AS prior_cnt
FROM counts c
LEFT JOIN counts earlier
    ON earlier.url = c.url
    AND earlier.window_start >= c.window_start - INTERVAL 1 MINUTE
    AND earlier.window_start < c.window_start
WHERE c.cnt >= 3
GROUP BY c.url, c.window_start, c.cnt
HAVING 4 * c.cnt > prior_cnt
