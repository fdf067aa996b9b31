WITH written AS (
    SELECT batch_id, seq, received_at, min(started_at) AS started, min(stored_at) AS stored,
        date_diff('microsecond', received_at, stored) / 1e6 AS latency
    FROM feed_writes JOIN txn_feed USING (seq)
    GROUP BY batch_id, seq, received_at
)
SELECT batch_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS row_cnt,
    min(received_at) AS first_receipt, max(received_at) AS last_receipt,
    min(started) AS started_at, max(stored) AS stored_at,
    date_diff('microsecond', first_receipt, started_at) / 1e6 AS wait_s,
    date_diff('microsecond', started_at, stored_at) / 1e6 AS work_s,
    max(latency) AS max_latency_s,
    count(*) FILTER (stored IS NULL OR latency > 600) AS breach_cnt, breach_cnt > 0 AS is_breach
FROM written
GROUP BY batch_id
