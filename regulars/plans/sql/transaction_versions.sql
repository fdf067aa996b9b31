WITH starts AS (
    SELECT *
    FROM (FROM txn_feed UNION ALL BY NAME FROM txns)
    WHERE id IN (SELECT id FROM txn_feed)
    QUALIFY lag((amt, tdate, buid, piid)) OVER (PARTITION BY id ORDER BY seq NULLS FIRST)
        IS DISTINCT FROM (amt, tdate, buid, piid)
)
SELECT id, row_number() OVER versions::INT AS version_no, amt, tdate, buid, piid,
    received_at AS valid_from, lead(received_at) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY id ORDER BY seq NULLS FIRST)
