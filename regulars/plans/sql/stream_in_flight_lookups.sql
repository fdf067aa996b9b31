SELECT request_id, seq, id, (epoch_us(requested_at) - epoch_us(received_at)) // 1000 AS age_ms
FROM pair_requests JOIN txn_feed USING (buid, piid)
WHERE received_at BETWEEN requested_at - INTERVAL 10 MINUTE AND requested_at
