SELECT time_bucket(INTERVAL 5 SECOND, proc_time) - to_seconds(back) AS window_start, count(url) AS cnt_url
FROM (SELECT *, unnest([0, 5]) AS back FROM pageviews)
GROUP BY ALL
