SELECT strftime(m, '%Y-%m') AS ym, count(*) FILTER (kind = 'lookback') AS lookback_cnt,
    count(*) FILTER (kind = 'all') AS all_cnt, count(*) FILTER (kind = 'recurrent') AS recur_cnt,
    sum(strlen(piid))::BIGINT AS byte_cnt
FROM (
    SELECT m, piid, 'lookback' AS kind FROM lookbacks
    UNION ALL SELECT m, piid, 'all' FROM customer_months
    UNION ALL SELECT m, piid, 'recurrent' FROM customer_months WHERE is_recurrent
)
WHERE m <= DATE '2021-09-01'
GROUP BY m
