WITH arrivals (stream, proc_time) AS (
    SELECT 'pageviews', proc_time FROM pageviews
    UNION ALL SELECT 'all_items', proc_time FROM all_items
    UNION ALL SELECT 'item_added', proc_time FROM item_added
    UNION ALL SELECT 'item_removed', proc_time FROM item_removed
    UNION ALL SELECT 'brands', proc_time FROM brands
    UNION ALL SELECT 'tax_status', proc_time FROM tax_status
    UNION ALL SELECT 'unenriched_items', proc_time FROM unenriched_items
)
SELECT stream, silent_from, silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000 AS silent_ms
FROM (
    SELECT stream, lag(proc_time) OVER (PARTITION BY stream ORDER BY proc_time) AS silent_from,
           proc_time AS silent_until
    FROM arrivals
)
WHERE silent_until > silent_from + INTERVAL 30 SECOND
