WITH watermarks AS (
    SELECT
        proc_time,
        max(max(ts)) OVER (ORDER BY proc_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 5 SECOND AS watermark_ts
    FROM pageviews
    GROUP BY proc_time
), windowed AS (
    SELECT
        url,
        date_trunc('second', ts) AS window_start,
        window_start + INTERVAL 1 SECOND AS window_end,
        coalesce(window_end <= watermark_ts, false) AS dropped
    FROM pageviews
    JOIN watermarks USING (proc_time)
    WHERE ts IS NOT NULL
)
SELECT window_start, window_end, count(url) FILTER (NOT dropped) AS cnt, count(*) FILTER (dropped) AS dropped_rows
FROM windowed
GROUP BY ALL
