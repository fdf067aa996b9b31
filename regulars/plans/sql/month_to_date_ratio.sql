WITH joined AS (
    SELECT buid, piid, m, is_recurrent, min(tdate::DATE) AS first_day
    FROM purchases JOIN customer_months USING (buid, piid, m)
    GROUP BY ALL
)
SELECT d.buid, txn_day, count(*) FILTER (first_day = txn_day) AS added_cnt, count(*) AS all_cnt,
    count(*) FILTER (is_recurrent) AS recur_cnt, recur_cnt / all_cnt AS rcr
FROM (SELECT DISTINCT buid, m, tdate::DATE AS txn_day FROM purchases) d
JOIN joined j ON d.buid = j.buid AND d.m = j.m AND first_day <= txn_day
GROUP BY d.buid, txn_day
