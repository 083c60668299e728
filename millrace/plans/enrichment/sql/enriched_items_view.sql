SELECT i.id, i.price, i.name, i.description, b.name AS brand_name, t.state_tax, t.country_tax
FROM unenriched_items i
JOIN brands b
    ON b.id = i.brand_id
    AND b.proc_time BETWEEN i.proc_time - INTERVAL 1 MINUTE AND i.proc_time + INTERVAL 1 MINUTE
JOIN tax_status t
    ON t.id = i.tax_status_id
    AND t.proc_time BETWEEN i.proc_time - INTERVAL 1 MINUTE AND i.proc_time + INTERVAL 1 MINUTE
