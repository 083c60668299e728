WITH messages AS (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_time FROM json_messages
), extents AS (
    SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset
    FROM messages
    GROUP BY ALL
), latest_commits AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_name, topic, partition_no ORDER BY commit_time DESC, next_offset DESC) = 1
), positions AS (
    SELECT group_name, topic, partition_no, end_offset,
           CASE WHEN next_offset <= end_offset THEN next_offset ELSE first_offset END AS start_offset
    FROM (SELECT DISTINCT group_name, topic FROM offset_commits)
    JOIN extents USING (topic)
    LEFT JOIN latest_commits USING (group_name, topic, partition_no)
)
SELECT p.group_name, p.topic, p.partition_no, p.start_offset, p.end_offset,
       count(m.msg_offset) AS unread_messages,
       (epoch_us(max(m.msg_time)) - epoch_us(min(m.msg_time))) // 1000 AS lag_ms
FROM positions p
LEFT JOIN messages m ON m.topic = p.topic AND m.partition_no = p.partition_no AND m.msg_offset >= p.start_offset
GROUP BY ALL
