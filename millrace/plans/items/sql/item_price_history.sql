WITH instants AS (
    SELECT id, price, proc_time
    FROM all_items
    WHERE id IS NOT NULL
    QUALIFY msg_id = max(msg_id) OVER (PARTITION BY id, proc_time)
), starts AS (
    SELECT *
    FROM instants
    WINDOW item AS (PARTITION BY id ORDER BY proc_time)
    QUALIFY row_number() OVER item = 1 OR lag(price) OVER item IS DISTINCT FROM price
)
SELECT id, row_number() OVER item AS version_no, price, proc_time AS valid_from, lead(proc_time) OVER item AS valid_to
FROM starts
WINDOW item AS (PARTITION BY id ORDER BY proc_time)
