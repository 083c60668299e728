WITH brand_versions AS (
    SELECT * FROM brands QUALIFY msg_id = max(msg_id) OVER (PARTITION BY id, proc_time)
), status_versions AS (
    SELECT * FROM tax_status QUALIFY msg_id = max(msg_id) OVER (PARTITION BY id, proc_time)
)
SELECT
    i.msg_id,
    i.id,
    i.price,
    i.name,
    i.description,
    b.name AS brand_name,
    t.state_tax,
    t.country_tax,
    b.msg_id AS brand_msg_id,
    t.msg_id AS tax_msg_id
FROM unenriched_items i
ASOF LEFT JOIN brand_versions b ON i.brand_id = b.id AND i.proc_time >= b.proc_time
ASOF LEFT JOIN status_versions t ON i.tax_status_id = t.id AND i.proc_time >= t.proc_time
