WITH messages AS (
    SELECT DISTINCT * FROM avro_messages
), frames AS (
    SELECT topic, 'key' AS side, hex(msg_key) AS digits FROM messages
    UNION ALL
    SELECT topic, 'value', hex(msg_value) FROM messages
), headers AS (
    SELECT *, CASE WHEN length(digits) >= 10 AND digits LIKE '00%' THEN ('0x' || digits[3:10])::BIGINT END AS schema_id
    FROM frames
)
SELECT
    topic,
    side,
    CASE
        WHEN digits IS NULL THEN 'null'
        WHEN length(digits) < 10 THEN 'short'
        WHEN digits NOT LIKE '00%' THEN 'bad_magic'
        WHEN subject IS NULL THEN 'unknown_schema'
        ELSE 'framed'
    END AS status,
    schema_id,
    subject,
    count(*) AS frame_count,
    sum(coalesce(length(digits) // 2, 0))::BIGINT AS total_bytes
FROM headers
LEFT JOIN registry_schemas USING (schema_id)
GROUP BY ALL
