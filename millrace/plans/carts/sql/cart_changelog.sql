WITH deltas AS (
    SELECT *, 1 AS delta FROM item_added
    UNION ALL
    SELECT *, -1 FROM item_removed
), replayed AS (
    SELECT *, count(*) OVER line AS delta_no, (sum(delta) OVER line)::BIGINT AS balance
    FROM deltas
    WINDOW line AS (PARTITION BY cart_id, item_id ORDER BY proc_time, delta DESC ROWS UNBOUNDED PRECEDING)
)
SELECT cart_id, item_id, delta_no, if(balance - delta > 0, '+U', '+I') AS op, balance AS quantity, proc_time
FROM replayed
WHERE balance > 0
UNION ALL
SELECT cart_id, item_id, delta_no, if(balance > 0, '-U', '-D'), balance - delta, proc_time
FROM replayed
WHERE balance - delta > 0
