SELECT coalesce(strftime(tdate, '%Y-%m'), 'none') AS ym, count(*) AS txn_cnt,
    count(DISTINCT buid) AS business_cnt, coalesce(sum(amt), 0)::BIGINT AS amt_sum,
    min(tdate) AS first_tdate, max(tdate) AS last_tdate
FROM txns
GROUP BY ALL
