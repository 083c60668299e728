WITH deltas AS (
    SELECT *
    FROM (SELECT *, 1 AS delta FROM item_added UNION ALL SELECT *, -1 FROM item_removed)
    WHERE cart_id IS NOT NULL AND item_id IS NOT NULL
), lines AS (
    SELECT cart_id, item_id, sum(delta)::BIGINT AS quantity FROM deltas GROUP BY ALL HAVING quantity > 0
)
SELECT item_id, count(*) AS carts_holding, sum(quantity)::BIGINT AS units_held, max(quantity) AS max_quantity
FROM lines
GROUP BY item_id
