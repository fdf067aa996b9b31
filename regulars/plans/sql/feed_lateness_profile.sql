SELECT received_at::DATE AS received_day, count(*) AS row_cnt,
    count(*) - count(tdate) AS undated_cnt,
    count(*) FILTER (tdate > received_at) AS ahead_cnt,
    count(*) FILTER (tdate < date_trunc('day', received_at)) AS earlier_day_cnt,
    count(*) FILTER (tdate < date_trunc('month', received_at)) AS earlier_month_cnt,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay_s,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) * 99 + 99) // 100] AS p99_delay_s,
    max(delay) AS max_delay_s
FROM (
    SELECT *, CASE WHEN tdate <= received_at
        THEN (epoch_us(received_at) - epoch_us(tdate)) // 1000000 END AS delay
    FROM txn_feed
)
GROUP BY 1
