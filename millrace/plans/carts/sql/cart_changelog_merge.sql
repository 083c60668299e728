WITH deltas AS (
    SELECT *, 1 AS delta FROM item_added
    UNION ALL
    SELECT *, -1 FROM item_removed
), hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, proc_time) AS batch_start, cart_id, item_id, sum(delta) AS net
    FROM deltas
    GROUP BY ALL
), shown AS (
    SELECT
        *,
        greatest(sum(net) OVER line - net, 0)::BIGINT AS old_quantity,
        greatest(sum(net) OVER line, 0)::BIGINT AS new_quantity
    FROM hours
    WINDOW line AS (PARTITION BY cart_id, item_id ORDER BY batch_start)
)
SELECT
    batch_start,
    cart_id,
    item_id,
    CASE WHEN old_quantity = 0 THEN 'insert' WHEN new_quantity = 0 THEN 'delete' ELSE 'update' END AS change_kind,
    old_quantity,
    new_quantity
FROM shown
WHERE old_quantity <> new_quantity
