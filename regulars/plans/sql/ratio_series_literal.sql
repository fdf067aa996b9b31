SELECT buid, strftime(m, '%Y-%m') AS ym, known_cnt, k.recur_cnt,
    k.recur_cnt / known_cnt AS known_share, coalesce(all_cnt, 0) AS all_cnt
FROM (
    SELECT buid, m, count(*) AS known_cnt, count(*) FILTER (txn_cnt > 1) AS recur_cnt
    FROM lookbacks
    GROUP BY ALL
) k
LEFT JOIN series USING (buid, m)
