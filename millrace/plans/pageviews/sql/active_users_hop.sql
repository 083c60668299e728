SELECT
    time_bucket(INTERVAL 5 SECOND, ts) - to_seconds(back) AS window_start,
    browser,
    count(*) AS view_count,
    count(DISTINCT user_id) AS user_count
FROM (SELECT *, unnest([0, 5]) AS back FROM pageviews WHERE ts IS NOT NULL)
GROUP BY ALL
