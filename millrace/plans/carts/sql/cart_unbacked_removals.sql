WITH deltas AS (
    SELECT *
    FROM (SELECT *, 1 AS delta FROM item_added UNION ALL SELECT *, -1 FROM item_removed)
    WHERE cart_id IS NOT NULL AND item_id IS NOT NULL
), lines AS (
    SELECT cart_id, item_id, list(delta ORDER BY proc_time, delta DESC) AS steps, sum(delta)::BIGINT AS plain_sum
    FROM deltas
    GROUP BY ALL
), floored AS (
    SELECT *, list_reduce(steps, lambda units, step: greatest(units + step, 0), 0)::BIGINT AS quantity FROM lines
), overdrawn AS (
    SELECT * FROM deltas QUALIFY sum(delta) OVER (PARTITION BY cart_id, item_id ORDER BY proc_time) < 0
)
SELECT cart_id, item_id, quantity - plain_sum AS refused_count, min(proc_time) AS first_refused_at, quantity, plain_sum
FROM floored
JOIN overdrawn USING (cart_id, item_id)
GROUP BY ALL
