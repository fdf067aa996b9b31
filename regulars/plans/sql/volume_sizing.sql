SELECT txn_day, sum(n)::BIGINT AS txn_cnt, sum(size)::BIGINT AS byte_cnt,
    first(h ORDER BY n DESC, h)::INT AS peak_hour, max(n) AS peak_cnt,
    sum(sum(size)) OVER (ORDER BY txn_day)::BIGINT AS total_bytes
FROM (
    SELECT tdate::DATE AS txn_day, hour(tdate) AS h, count(*) AS n,
        sum(12 + strlen(concat(id, buid, piid))) AS size
    FROM txns
    WHERE tdate IS NOT NULL
    GROUP BY ALL
)
GROUP BY txn_day
