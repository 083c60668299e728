WITH deltas AS (
    SELECT *
    FROM (SELECT *, 1 AS delta FROM item_added UNION ALL SELECT *, -1 FROM item_removed)
    WHERE cart_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT cart_id, item_id, proc_time AS added_at, lead(proc_time) OVER cart AS removed_at
FROM deltas
WINDOW cart AS (PARTITION BY cart_id ORDER BY proc_time, delta DESC, item_id)
QUALIFY delta = 1
    AND lead(delta) OVER cart = -1
    AND lead(item_id) OVER cart = item_id
    AND removed_at < added_at + INTERVAL 1 MINUTE
