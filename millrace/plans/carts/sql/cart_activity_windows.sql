WITH deltas AS (
    SELECT *, 1 AS delta FROM item_added
    UNION ALL
    SELECT *, -1 FROM item_removed
)
SELECT
    cart_id,
    time_bucket(INTERVAL 5 SECOND, proc_time) AS window_start,
    count(*) FILTER (delta = 1) AS added_count,
    count(*) FILTER (delta = -1) AS removed_count,
    sum(delta)::BIGINT AS net_change
FROM deltas
GROUP BY ALL
