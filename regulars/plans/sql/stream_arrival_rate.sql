SELECT window_start, sum(n)::BIGINT AS row_cnt, count(buid) AS business_cnt,
    first(buid ORDER BY n DESC, buid) FILTER (buid IS NOT NULL) AS top_buid,
    coalesce(max(n) FILTER (buid IS NOT NULL), 0) AS top_cnt
FROM (
    SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start, buid, count(*) AS n
    FROM txn_feed
    GROUP BY ALL
)
GROUP BY window_start
