WITH versions AS (
    SELECT * FROM all_items QUALIFY msg_id = max(msg_id) OVER (PARTITION BY id, proc_time)
), newest AS (
    SELECT * FROM versions QUALIFY proc_time = max(proc_time) OVER (PARTITION BY id)
)
SELECT a.cart_id, a.item_id, a.proc_time, v.msg_id AS price_msg_id, v.price AS price_then, n.price AS price_now
FROM item_added a
ASOF LEFT JOIN versions v ON a.item_id = v.id AND a.proc_time >= v.proc_time
LEFT JOIN newest n ON a.item_id = n.id
