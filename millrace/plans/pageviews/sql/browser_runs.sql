WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, proc_time, browser) AS place
    FROM pageviews
    WHERE user_id IS NOT NULL AND browser IS NOT NULL AND ts IS NOT NULL
), runs AS (
    SELECT user_id, browser, min(place) AS place, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS view_count
    FROM (SELECT *, place - row_number() OVER (PARTITION BY user_id, browser ORDER BY place) AS run FROM numbered)
    GROUP BY user_id, browser, run
)
SELECT
    user_id,
    row_number() OVER visitor AS run_no,
    browser,
    first_ts,
    last_ts,
    view_count,
    lead(browser) OVER visitor AS next_browser
FROM runs
WINDOW visitor AS (PARTITION BY user_id ORDER BY place)
