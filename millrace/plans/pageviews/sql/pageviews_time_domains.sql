WITH views AS (
    SELECT time_bucket(INTERVAL 5 SECOND, ts) AS happened, time_bucket(INTERVAL 5 SECOND, proc_time) AS arrived
    FROM pageviews
    WHERE url IS NOT NULL
), by_event AS (
    SELECT happened AS window_start, count(*) AS events, count(*) FILTER (arrived = happened) AS prompt
    FROM views
    WHERE happened IS NOT NULL
    GROUP BY ALL
), by_arrival AS (
    SELECT arrived AS window_start, count(*) AS arrivals, count(happened) AS timed_arrivals FROM views GROUP BY ALL
)
SELECT
    window_start,
    coalesce(events, 0) AS event_cnt,
    coalesce(arrivals, 0) AS proc_cnt,
    coalesce(prompt, 0) AS both_cnt,
    (sum(coalesce(events, 0) - coalesce(timed_arrivals, 0)) OVER (ORDER BY window_start))::BIGINT AS backlog
FROM by_event
FULL JOIN by_arrival USING (window_start)
