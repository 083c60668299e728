SELECT id, price, name, description, brand_id, tax_status_id
FROM all_items
WHERE id = 1
