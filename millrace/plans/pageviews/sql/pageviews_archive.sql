SELECT
    ts::DATE AS event_date,
    hour(ts)::INTEGER AS event_hour,
    count(*) AS row_count,
    count(url) AS url_count,
    min(proc_time) AS first_arrival,
    max(proc_time) AS last_arrival
FROM pageviews
GROUP BY ALL
