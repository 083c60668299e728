SELECT window_seconds, time_bucket(to_seconds(window_seconds), proc_time) AS window_start, count(url) AS cnt
FROM (SELECT *, unnest([1, 5]) AS window_seconds FROM pageviews)
GROUP BY ALL
