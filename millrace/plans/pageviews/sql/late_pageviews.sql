WITH watermarks AS (
    SELECT
        proc_time,
        max(max(ts)) OVER (ORDER BY proc_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 5 SECOND AS watermark_ts
    FROM pageviews
    GROUP BY proc_time
)
SELECT url, user_id, browser, ts, proc_time, watermark_ts, (epoch_us(watermark_ts) - epoch_us(ts)) // 1000 AS behind_ms
FROM pageviews
JOIN watermarks USING (proc_time)
WHERE ts < watermark_ts
