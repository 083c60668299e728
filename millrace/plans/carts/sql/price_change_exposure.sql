WITH prices AS (
    SELECT id, price, proc_time
    FROM all_items
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, proc_time ORDER BY msg_id DESC) = 1
), changes AS (
    SELECT id AS item_id, proc_time AS changed_at, lag(price) OVER history AS old_price, price AS new_price
    FROM prices
    WINDOW history AS (PARTITION BY id ORDER BY proc_time)
    QUALIFY row_number() OVER history > 1 AND old_price IS DISTINCT FROM new_price
), deltas AS (
    SELECT *, 1 AS delta FROM item_added
    UNION ALL
    SELECT *, -1 FROM item_removed
), held AS (
    SELECT item_id, changed_at, cart_id, sum(delta) AS units
    FROM changes JOIN deltas USING (item_id)
    WHERE cart_id IS NOT NULL AND proc_time <= changed_at
    GROUP BY ALL
    HAVING sum(delta) > 0
), exposed AS (
    SELECT item_id, changed_at, old_price, new_price,
           count(cart_id) AS carts_holding, coalesce(sum(units), 0)::BIGINT AS units_held
    FROM changes LEFT JOIN held USING (item_id, changed_at)
    GROUP BY ALL
)
SELECT *, (units_held * (new_price - old_price))::DECIMAL(38, 2) AS value_change
FROM exposed
