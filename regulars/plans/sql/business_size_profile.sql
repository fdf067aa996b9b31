SELECT *, row_number() OVER ranking AS pos,
    sum(txn_cnt) OVER ranking / sum(txn_cnt) OVER () AS cumulative_share
FROM (
    SELECT buid, count(*) AS txn_cnt, count(DISTINCT piid) AS customer_cnt,
        count(DISTINCT date_trunc('month', tdate)) AS month_cnt
    FROM txns
    WHERE buid IS NOT NULL
    GROUP BY buid
)
WINDOW ranking AS (ORDER BY txn_cnt DESC, buid)
