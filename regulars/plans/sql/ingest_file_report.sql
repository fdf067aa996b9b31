WITH compared AS (
    SELECT line_seq, (amt, tdate, buid, piid) AS own,
        lag((amt, tdate, buid, piid)) OVER (PARTITION BY id ORDER BY line_seq) AS earlier
    FROM valid_lines
)
SELECT file_name, count(*) AS line_cnt, count(*) - count(own) AS rejected_cnt,
    count(own) - count(earlier) AS first_cnt, count(*) FILTER (own = earlier) AS resent_cnt,
    count(*) FILTER (own <> earlier) AS corrected_cnt
FROM txn_lines LEFT JOIN compared USING (line_seq)
GROUP BY file_name
