SELECT * EXCLUDE (received_at)
FROM txn_feed SEMI JOIN baseline USING (buid, piid)
WHERE strftime(tdate, '%Y-%m') = '2021-09'
