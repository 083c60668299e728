WITH deltas AS (
    SELECT *
    FROM (SELECT *, 1 AS delta FROM item_added UNION ALL SELECT *, -1 FROM item_removed)
    WHERE cart_id IS NOT NULL AND item_id IS NOT NULL
), lines AS (
    SELECT cart_id, item_id, sum(delta)::DECIMAL(20, 0) AS quantity FROM deltas GROUP BY ALL HAVING quantity > 0
), items AS (
    SELECT * FROM all_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY proc_time DESC, msg_id DESC) = 1
), statuses AS (
    SELECT * FROM tax_status QUALIFY row_number() OVER (PARTITION BY id ORDER BY proc_time DESC, msg_id DESC) = 1
)
SELECT
    cart_id,
    sum(quantity)::BIGINT AS units,
    coalesce(sum(quantity) FILTER (price IS NULL), 0)::BIGINT AS unpriced_units,
    coalesce(sum(quantity * price), 0)::DECIMAL(38, 2) AS net_total,
    coalesce(sum(quantity * price * (1 + coalesce(state_tax, 0) + coalesce(country_tax, 0))), 0)::DECIMAL(38, 4)
        AS gross_total
FROM lines
LEFT JOIN items ON items.id = item_id
LEFT JOIN statuses ON statuses.id = tax_status_id
GROUP BY cart_id
