WITH messages AS (
    SELECT topic, partition_no, msg_offset, msg_time, count(*) AS copies FROM avro_messages GROUP BY ALL
), compared AS (
    SELECT
        *,
        coalesce(msg_offset - lag(msg_offset) OVER log - 1, 0) AS gap,
        max(msg_time) OVER (log ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM messages
    WINDOW log AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
)
SELECT
    topic,
    partition_no,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) AS message_count,
    sum(copies - 1)::BIGINT AS redelivered_rows,
    count(*) FILTER (gap > 0) AS gap_count,
    sum(gap)::BIGINT AS missing_offsets,
    max(gap) AS longest_gap,
    count(*) FILTER (msg_time < newest_before) AS out_of_order
FROM compared
GROUP BY ALL
