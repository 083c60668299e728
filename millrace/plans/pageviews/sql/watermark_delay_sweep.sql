WITH progress AS (
    SELECT proc_time, max(max(ts)) OVER (ORDER BY proc_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM pageviews
    GROUP BY proc_time
), counted AS (
    SELECT delay_seconds, count(ts) AS total_rows, count(*) FILTER (ts < newest - to_seconds(delay_seconds)) AS late_rows
    FROM (SELECT unnest([0, 1, 2, 5, 10, 30, 60, 300]) AS delay_seconds)
    LEFT JOIN (SELECT * FROM pageviews JOIN progress USING (proc_time)) ON true
    GROUP BY ALL
)
SELECT *, late_rows / nullif(total_rows, 0) AS late_share
FROM counted
