WITH watermarks AS (
    SELECT
        proc_time,
        max(max(ts)) OVER (ORDER BY proc_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 5 SECOND AS watermark_ts
    FROM pageviews
    GROUP BY proc_time
), views AS (
    SELECT * FROM pageviews JOIN watermarks USING (proc_time) WHERE ts >= coalesce(watermark_ts, ts)
), candidates AS (
    SELECT
        user_id,
        row_number() OVER visitor AS place,
        browser AS browser1,
        lead(browser) OVER visitor AS browser2,
        ts AS ts1,
        lead(ts) OVER visitor AS ts2
    FROM views
    WINDOW visitor AS (PARTITION BY user_id ORDER BY ts, proc_time, browser NULLS FIRST)
    QUALIFY browser1 <> browser2 AND ts2 < ts1 + INTERVAL 1 SECOND
), switches AS (
    SELECT *
    FROM (SELECT *, place - row_number() OVER (PARTITION BY user_id ORDER BY place) AS chain FROM candidates)
    QUALIFY row_number() OVER (PARTITION BY user_id, chain ORDER BY place) % 2 = 1
)
SELECT user_id, browser1, browser2, ts1, ts2
FROM switches
