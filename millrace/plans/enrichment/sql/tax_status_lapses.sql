WITH pauses AS (
    SELECT id, proc_time AS silent_from,
           lead(proc_time) OVER (PARTITION BY id ORDER BY proc_time, msg_id) AS silent_until
    FROM tax_status
    WHERE id IS NOT NULL
)
SELECT p.id AS tax_status_id, p.silent_from, p.silent_until,
       count(i.msg_id) AS lost_items,
       CAST(coalesce(sum(i.price), 0) AS DECIMAL(38, 2)) AS lost_value
FROM pauses p
LEFT JOIN unenriched_items i
       ON i.tax_status_id = p.id
      AND i.proc_time > p.silent_from + INTERVAL 1 MINUTE
      AND i.proc_time < p.silent_until - INTERVAL 1 MINUTE
WHERE p.silent_until > p.silent_from + INTERVAL 2 MINUTE
GROUP BY ALL
