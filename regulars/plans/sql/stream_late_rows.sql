SELECT seq, id, buid, piid, strftime(tdate, '%Y-%m') AS ym,
    date_diff('month', tdate, received_at)::INT AS months_late,
    buid IS NOT NULL AND piid IS NOT NULL AND NOT EXISTS (
        FROM pair_months p
        WHERE p.buid = f.buid AND p.piid = f.piid AND p.m = date_trunc('month', f.tdate)
    ) AS is_new_member
FROM txn_feed f
WHERE tdate < date_trunc('month', received_at)
