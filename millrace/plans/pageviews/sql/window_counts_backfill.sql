WITH counted AS (
    SELECT
        date_trunc('minute', ts) AS window_start,
        url,
        count(*) FILTER (proc_time <= date_trunc('minute', ts) + INTERVAL 65 SECOND) AS published_cnt,
        count(*) AS cnt
    FROM pageviews
    WHERE ts IS NOT NULL AND url IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE published_cnt WHEN 0 THEN 'inserted' WHEN cnt THEN 'kept' ELSE 'updated' END AS change_kind
FROM counted
