WITH deltas AS (
    SELECT *, 1 AS delta FROM item_added
    UNION ALL
    SELECT *, -1 FROM item_removed
)
SELECT cart_id, item_id, sum(delta)::BIGINT AS quantity
FROM deltas
GROUP BY ALL
HAVING quantity > 0
