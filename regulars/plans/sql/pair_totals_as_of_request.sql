WITH seen AS (
    SELECT request_id, v.id, v.amt
    FROM pair_requests r JOIN (FROM txn_feed UNION ALL BY NAME FROM txns) v USING (buid, piid)
    WHERE coalesce(v.received_at <= requested_at, true) AND NOT EXISTS (
        FROM txn_feed later
        WHERE later.id = v.id AND later.received_at <= r.requested_at
            AND coalesce(later.seq > v.seq, true)
    )
)
SELECT request_id, count(id) AS txn_cnt,
    coalesce(sum(amt) FILTER (id IS NOT NULL), 0)::BIGINT AS amt_sum
FROM pair_requests LEFT JOIN seen USING (request_id)
GROUP BY request_id
