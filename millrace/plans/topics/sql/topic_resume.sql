WITH messages AS (
    SELECT DISTINCT
        topic, partition_no, msg_offset, msg_time, max(msg_offset) OVER (PARTITION BY topic, partition_no) AS last_offset
    FROM json_messages
), positions AS (
    SELECT *
    FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_name, topic, partition_no ORDER BY commit_time DESC, next_offset DESC) = 1
)
SELECT
    group_name,
    topic,
    partition_no,
    msg_offset,
    msg_time,
    CASE WHEN next_offset IS NULL OR next_offset > last_offset + 1 THEN 'earliest' ELSE 'committed' END AS start_mode
FROM (SELECT DISTINCT group_name, topic FROM offset_commits)
JOIN messages USING (topic)
LEFT JOIN positions USING (group_name, topic, partition_no)
WHERE start_mode = 'earliest' OR msg_offset >= next_offset
