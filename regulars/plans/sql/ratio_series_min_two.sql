SELECT buid, ym, count(*) AS all_cnt, count(*) FILTER (prior_txn_cnt >= 2) AS recur_cnt,
    recur_cnt / all_cnt AS rcr
FROM customer_months
GROUP BY buid, ym
