SELECT time_bucket(INTERVAL 1 SECOND, ts) AS window_start, count(url) AS cnt
FROM pageviews
WHERE ts IS NOT NULL
GROUP BY ALL
