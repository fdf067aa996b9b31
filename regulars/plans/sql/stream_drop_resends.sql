SELECT *
FROM txn_feed
WINDOW sends AS (PARTITION BY id ORDER BY seq)
QUALIFY id IS NULL
    OR lag((amt, tdate, buid, piid)) OVER sends IS DISTINCT FROM (amt, tdate, buid, piid)
    OR abs(epoch_us(received_at) - epoch_us(lag(received_at) OVER sends)) > 600000000
