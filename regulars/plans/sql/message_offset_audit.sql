SELECT topic, msg_partition, sum(deliveries)::BIGINT AS delivery_cnt, count(*) AS message_cnt,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (step > 1) AS gap_cnt, coalesce(sum(step - 1), 0)::BIGINT AS missing_cnt,
    count(*) FILTER (msg_value IS NOT NULL AND copy_no > 1) AS retry_cnt
FROM (
    SELECT *,
        msg_offset - lag(msg_offset)
            OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS step,
        row_number() OVER (PARTITION BY topic, msg_partition, msg_value ORDER BY msg_offset)
            AS copy_no
    FROM (SELECT *, count(*) AS deliveries FROM txn_messages GROUP BY ALL)
)
GROUP BY topic, msg_partition
