SELECT buid, ym, count(*) AS txn_cnt, count(*) FILTER (is_recurrent) AS recur_txn_cnt,
    coalesce(sum(amt), 0)::BIGINT AS amt_sum,
    coalesce(sum(amt) FILTER (is_recurrent), 0)::BIGINT AS recur_amt_sum,
    CASE WHEN amt_sum > 0 THEN recur_amt_sum / amt_sum END AS spend_share
FROM purchases JOIN customer_months USING (buid, piid, ym)
GROUP BY buid, ym
