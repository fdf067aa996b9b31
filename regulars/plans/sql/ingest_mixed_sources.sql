SELECT id, amt, tdate, buid, piid, origin
FROM (
    SELECT *, 0 AS turn, 'txns' AS origin FROM txns
    UNION ALL BY NAME
    SELECT *, 1 AS turn, 'txn_messages' AS origin
    FROM messages JOIN parsed USING (raw_line)
    WHERE is_valid
    UNION ALL BY NAME
    SELECT *, 2 AS turn, 'txn_lines' AS origin FROM line_winners
    UNION ALL BY NAME
    SELECT *, 3 AS turn, 'txn_feed' AS origin FROM feed_winners
)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY turn DESC, msg_time DESC, topic DESC, msg_partition DESC, msg_offset DESC
) = 1
