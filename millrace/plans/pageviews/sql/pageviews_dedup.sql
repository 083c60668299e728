SELECT url, user_id, browser, ts, min(proc_time) AS proc_time
FROM pageviews
WHERE ts IS NOT NULL
GROUP BY ALL
