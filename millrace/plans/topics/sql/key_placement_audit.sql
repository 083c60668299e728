WITH messages AS (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_key FROM avro_messages
), described AS (
    SELECT *,
           count(msg_key) OVER (PARTITION BY topic, partition_no, msg_key) AS key_messages,
           min(partition_no) OVER of_key < max(partition_no) OVER of_key AS is_split
    FROM messages
    WINDOW of_key AS (PARTITION BY topic, msg_key)
)
SELECT topic, partition_no,
       count(*) AS message_count,
       count(*) - count(msg_key) AS keyless_messages,
       count(DISTINCT msg_key) AS key_count,
       max(key_messages) AS busiest_key_messages,
       count(DISTINCT msg_key) FILTER (WHERE is_split) AS split_keys
FROM described
GROUP BY ALL
