SELECT
    i.msg_id AS item_msg_id,
    b.msg_id AS brand_msg_id,
    i.id,
    i.brand_id,
    b.name AS brand_name,
    i.proc_time AS item_time,
    b.proc_time AS brand_time
FROM unenriched_items i
JOIN brands b
    ON b.id = i.brand_id
    AND b.proc_time BETWEEN i.proc_time - INTERVAL 1 MINUTE AND i.proc_time + INTERVAL 1 MINUTE
