WITH deltas AS (
    SELECT *
    FROM (SELECT *, 1 AS delta FROM item_added UNION ALL SELECT *, -1 FROM item_removed)
    WHERE cart_id IS NOT NULL AND item_id IS NOT NULL
), idle AS (
    SELECT cart_id, proc_time AS idle_since
    FROM (SELECT DISTINCT cart_id, proc_time FROM deltas)
    QUALIFY coalesce(lead(proc_time) OVER (PARTITION BY cart_id ORDER BY proc_time) > proc_time + INTERVAL 30 MINUTE, true)
        AND proc_time + INTERVAL 30 MINUTE <= (SELECT max(proc_time) FROM deltas)
), content AS (
    SELECT cart_id, idle_since, item_id, sum(delta) AS balance
    FROM idle
    JOIN deltas USING (cart_id)
    WHERE proc_time <= idle_since
    GROUP BY ALL
)
SELECT cart_id, idle_since, count(*) AS line_count, sum(balance)::BIGINT AS units
FROM content
WHERE balance > 0
GROUP BY ALL
