WITH i AS (
    SELECT * FROM unenriched_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY proc_time DESC, msg_id DESC) = 1
), b AS (
    SELECT * FROM brands QUALIFY row_number() OVER (PARTITION BY id ORDER BY proc_time DESC, msg_id DESC) = 1
), t AS (
    SELECT * FROM tax_status QUALIFY row_number() OVER (PARTITION BY id ORDER BY proc_time DESC, msg_id DESC) = 1
)
SELECT i.id, i.price, i.name, i.description, b.name AS brand_name, t.state_tax, t.country_tax
FROM i
JOIN b ON b.id = i.brand_id
JOIN t ON t.id = i.tax_status_id
WHERE i.id IS NOT NULL
