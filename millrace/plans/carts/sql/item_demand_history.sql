WITH deltas AS (
    SELECT *
    FROM (SELECT *, 1 AS delta FROM item_added UNION ALL SELECT *, -1 FROM item_removed)
    WHERE cart_id IS NOT NULL AND item_id IS NOT NULL
), windows AS (
    SELECT DISTINCT item_id, time_bucket(INTERVAL 10 MINUTE, proc_time) + INTERVAL 10 MINUTE AS window_end FROM deltas
), balances AS (
    SELECT item_id, window_end, cart_id, sum(delta) AS balance
    FROM windows
    JOIN deltas USING (item_id)
    WHERE proc_time < window_end
    GROUP BY ALL
)
SELECT item_id, window_end, count(*) FILTER (balance > 0) AS carts_holding, sum(greatest(balance, 0))::BIGINT AS units_held
FROM balances
GROUP BY ALL
