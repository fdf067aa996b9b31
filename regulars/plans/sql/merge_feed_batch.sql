SELECT id, seq, (SELECT count(*) FROM txn_feed f WHERE f.id = w.id) AS arrival_cnt,
    CASE WHEN t.id IS NULL THEN 'inserted'
        WHEN (t.amt, t.tdate, t.buid, t.piid) IS NOT DISTINCT FROM (w.amt, w.tdate, w.buid, w.piid)
        THEN 'unchanged' ELSE 'updated' END AS change_kind,
    strftime(t.tdate, '%Y-%m') AS old_ym, strftime(w.tdate, '%Y-%m') AS new_ym
FROM feed_winners w LEFT JOIN txns t USING (id)
