SELECT
    *,
    window_start + INTERVAL 10 MINUTE AS window_end,
    window_start + INTERVAL 10 MINUTE - INTERVAL 1 MILLISECOND AS window_time,
    row_number() OVER (PARTITION BY window_start ORDER BY id NULLS FIRST, msg_id) AS sort_no
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, proc_time) AS window_start FROM all_items)
