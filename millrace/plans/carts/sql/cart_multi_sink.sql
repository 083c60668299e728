WITH deltas AS (
    SELECT *, 1 AS delta FROM item_added
    UNION ALL
    SELECT *, -1 FROM item_removed
), lines AS (
    SELECT cart_id, item_id, count(*) AS actions, count(*) FILTER (delta = 1) AS adds, sum(delta) AS balance
    FROM deltas
    GROUP BY ALL
)
SELECT
    cart_id,
    sum(actions)::BIGINT AS action_rows,
    sum(adds)::BIGINT AS items_in_cart,
    count(*) FILTER (balance > 0) AS state_lines,
    sum(greatest(balance, 0))::BIGINT AS state_units
FROM lines
GROUP BY cart_id
