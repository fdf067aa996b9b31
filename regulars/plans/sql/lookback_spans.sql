WITH runs AS (
    SELECT buid, piid, min(m) AS from_m, max(m) AS to_m
    FROM (
        SELECT *, m - to_months(row_number() OVER (PARTITION BY buid, piid ORDER BY m)::INT) AS run
        FROM lookbacks
    )
    GROUP BY buid, piid, run
)
SELECT buid, piid, strftime(from_m, '%Y-%m') AS from_ym, strftime(to_m, '%Y-%m') AS to_ym,
    count(*) AS txn_cnt
FROM runs JOIN purchases USING (buid, piid)
WHERE m + INTERVAL 1 MONTH BETWEEN from_m AND to_m
GROUP BY ALL
