SELECT
    *,
    date_trunc('second', proc_time) AS window_start,
    window_start + INTERVAL 1 SECOND AS window_end,
    window_end - INTERVAL 1 MILLISECOND AS window_time
FROM pageviews
