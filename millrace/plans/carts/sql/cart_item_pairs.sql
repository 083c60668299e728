WITH deltas AS (
    SELECT *
    FROM (SELECT *, 1 AS delta FROM item_added UNION ALL SELECT *, -1 FROM item_removed)
    WHERE cart_id IS NOT NULL AND item_id IS NOT NULL
), lines AS (
    SELECT cart_id, item_id, count(*) OVER (PARTITION BY item_id) AS carts
    FROM deltas
    GROUP BY cart_id, item_id
    HAVING sum(delta) > 0
), pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS carts_both, a.carts AS carts_a, b.carts AS carts_b
    FROM lines a
    JOIN lines b ON a.cart_id = b.cart_id AND a.item_id < b.item_id
    GROUP BY ALL
)
SELECT *, carts_both * (SELECT count(DISTINCT cart_id) FROM lines) / (carts_a * carts_b) AS lift
FROM pairs
WHERE carts_both >= 2
