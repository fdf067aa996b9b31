WITH held AS (
    SELECT ym, buid, piid FROM purchases
    UNION
    SELECT strftime(tdate, '%Y-%m'), buid, piid
    FROM txn_feed
    WHERE id IS NOT NULL AND tdate::DATE = received_at::DATE
        AND buid IS NOT NULL AND piid IS NOT NULL
),
actual AS (SELECT ym, buid, piid FROM current_pair_months)
SELECT *, 'stale' AS finding FROM (FROM held EXCEPT FROM actual) WHERE ym >= '2021-09'
UNION ALL
SELECT *, 'missing' FROM (FROM actual EXCEPT FROM held) WHERE ym >= '2021-09'
