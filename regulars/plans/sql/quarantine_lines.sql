SELECT line_seq, file_name, raw_line,
    CASE WHEN is_valid IS NULL THEN 'field_count'
        WHEN list_contains(string_split(raw_line, '|'), '') THEN 'empty_field'
        WHEN amt IS NULL THEN 'bad_amt' ELSE 'bad_tdate' END AS reason
FROM txn_lines LEFT JOIN parsed USING (raw_line)
WHERE is_valid IS NOT TRUE
