SELECT
    i.msg_id AS item_msg_id,
    b.msg_id AS brand_msg_id,
    t.msg_id AS tax_msg_id,
    i.id,
    i.price,
    b.name AS brand_name,
    t.state_tax,
    t.country_tax,
    CASE
        WHEN b.msg_id IS NULL AND t.msg_id IS NULL THEN 'neither'
        WHEN b.msg_id IS NULL THEN 'no_brand'
        WHEN t.msg_id IS NULL THEN 'no_tax'
        ELSE 'matched'
    END AS outcome
FROM unenriched_items i
LEFT JOIN brands b
    ON b.id = i.brand_id
    AND b.proc_time BETWEEN i.proc_time - INTERVAL 1 MINUTE AND i.proc_time + INTERVAL 1 MINUTE
LEFT JOIN tax_status t
    ON t.id = i.tax_status_id
    AND t.proc_time BETWEEN i.proc_time - INTERVAL 1 MINUTE AND i.proc_time + INTERVAL 1 MINUTE
