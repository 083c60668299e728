SELECT date_trunc('second', ts) AS window_start, count(url) AS cnt
FROM pageviews
GROUP BY ALL
