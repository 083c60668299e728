WITH seconds AS (
    SELECT date_trunc('second', ts) AS second_start, count(url) AS views FROM pageviews WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT
    date_trunc('minute', second_start) AS window_start,
    sum(views)::BIGINT AS cnt,
    count(*) AS active_seconds,
    max(views) AS peak_cnt,
    first(second_start ORDER BY views DESC, second_start) AS peak_second
FROM seconds
GROUP BY ALL
