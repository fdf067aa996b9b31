SELECT topic, msg_partition, msg_offset, try(decode(msg_key)) AS key_text,
    id, amt, tdate, buid, piid, is_valid IS TRUE AS is_valid
FROM messages LEFT JOIN parsed USING (raw_line)
