WITH numbered AS (
    SELECT cart_id, proc_time, row_number() OVER (PARTITION BY cart_id ORDER BY proc_time) AS delta_no
    FROM item_added
)
SELECT cart_id, delta_no, if(delta_no = 1, '+I', '+U') AS op, delta_no AS quantity, proc_time
FROM numbered
UNION ALL
SELECT cart_id, delta_no, '-U', delta_no - 1, proc_time
FROM numbered
WHERE delta_no > 1
