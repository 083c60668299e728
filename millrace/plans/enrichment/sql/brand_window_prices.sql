SELECT
    time_bucket(INTERVAL 10 MINUTE, i.proc_time) AS window_start,
    i.brand_id,
    count(*) AS enriched_rows,
    min(i.price) AS min_price,
    max(i.price) AS max_price,
    sum(i.price * (1 + t.state_tax + t.country_tax))::DECIMAL(38, 4) AS gross_total
FROM unenriched_items i
JOIN brands b
    ON b.id = i.brand_id
    AND b.proc_time BETWEEN i.proc_time - INTERVAL 1 MINUTE AND i.proc_time + INTERVAL 1 MINUTE
JOIN tax_status t
    ON t.id = i.tax_status_id
    AND t.proc_time BETWEEN i.proc_time - INTERVAL 1 MINUTE AND i.proc_time + INTERVAL 1 MINUTE
GROUP BY ALL
