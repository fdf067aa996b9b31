WITH winners AS (
    SELECT id, amt, tdate, buid, piid
    FROM messages JOIN parsed USING (raw_line)
    WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY msg_time DESC, topic DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT * FROM winners UNION ALL SELECT * FROM txns ANTI JOIN winners USING (id)
