WITH views AS (
    SELECT * FROM pageviews WHERE ts IS NOT NULL AND user_id IS NOT NULL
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
SELECT
    date_trunc('minute', ts2) AS window_start,
    browser1,
    browser2,
    count(*) AS match_count,
    count(DISTINCT user_id) AS user_count
FROM switches
GROUP BY ALL
