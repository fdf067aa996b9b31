SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY tdate DESC, id)::INT AS pos,
    id, amt, tdate
FROM pair_requests JOIN txns USING (buid, piid)
WHERE tdate <= requested_at
QUALIFY pos <= 20
