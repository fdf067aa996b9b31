SELECT buid,
    row_number() OVER (
        PARTITION BY buid ORDER BY prior_month_cnt DESC, prior_txn_cnt DESC, piid
    )::INT AS pos,
    piid, prior_month_cnt AS month_cnt, prior_txn_cnt AS txn_cnt
FROM month_set
WHERE is_recurrent
QUALIFY pos <= 10
