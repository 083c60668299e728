WITH uses (used_in, defined_in, id, proc_time) AS (
    SELECT 'item_added', 'all_items', item_id, proc_time FROM item_added
    UNION ALL SELECT 'item_removed', 'all_items', item_id, proc_time FROM item_removed
    UNION ALL SELECT 'all_items', 'brands', brand_id, proc_time FROM all_items
    UNION ALL SELECT 'all_items', 'tax_status', tax_status_id, proc_time FROM all_items
    UNION ALL SELECT 'unenriched_items', 'brands', brand_id, proc_time FROM unenriched_items
    UNION ALL SELECT 'unenriched_items', 'tax_status', tax_status_id, proc_time FROM unenriched_items
), definitions (defined_in, id, known_since) AS (
    SELECT 'all_items', id, min(proc_time) FROM all_items GROUP BY id
    UNION ALL SELECT 'brands', id, min(proc_time) FROM brands GROUP BY id
    UNION ALL SELECT 'tax_status', id, min(proc_time) FROM tax_status GROUP BY id
)
SELECT used_in, defined_in, id, count(*) AS uses, min(proc_time) AS first_use, known_since,
       (epoch_us(known_since) - epoch_us(min(proc_time))) // 1000 AS wait_ms
FROM uses LEFT JOIN definitions USING (defined_in, id)
WHERE id IS NOT NULL
GROUP BY used_in, defined_in, id, known_since
HAVING known_since IS NULL OR min(proc_time) < known_since
