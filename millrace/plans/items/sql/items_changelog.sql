WITH contents AS (
    SELECT msg_id, id, proc_time, struct_pack(price, name, description, brand_id, tax_status_id) AS content
    FROM all_items
    WHERE id IS NOT NULL
), revisions AS (
    SELECT *, lag(content) OVER (PARTITION BY id ORDER BY proc_time, msg_id) AS earlier
    FROM contents
), changes AS (
    SELECT msg_id, '+I' AS op, id, content, proc_time FROM revisions WHERE earlier IS NULL
    UNION ALL
    SELECT msg_id, '-U', id, earlier, proc_time FROM revisions WHERE earlier IS NOT NULL AND earlier IS DISTINCT FROM content
    UNION ALL
    SELECT msg_id, '+U', id, content, proc_time FROM revisions WHERE earlier IS NOT NULL AND earlier IS DISTINCT FROM content
)
SELECT msg_id, op, id, content.*, proc_time
FROM changes
