WITH away AS (
    SELECT a.buid, a.m, date_diff('month', b.m, a.m) AS gap
    FROM pair_months a ASOF LEFT JOIN pair_months b
        ON a.buid = b.buid AND a.piid = b.piid AND a.m > b.m
),
flows AS (
    SELECT buid, m, CASE WHEN gap IS NULL THEN 'first' WHEN gap = 1 THEN 'kept'
        WHEN gap <= 12 THEN 'returned' ELSE 'revived' END AS kind
    FROM away
    UNION ALL
    SELECT buid, m, 'lapsed'
    FROM lookbacks ANTI JOIN pair_months USING (buid, piid, m)
    WHERE last_m = m - INTERVAL 12 MONTH
)
SELECT buid, strftime(m, '%Y-%m') AS ym, count(*) FILTER (kind = 'first') AS first_cnt,
    count(*) FILTER (kind = 'kept') AS kept_cnt,
    count(*) FILTER (kind = 'returned') AS returned_cnt,
    count(*) FILTER (kind = 'revived') AS revived_cnt,
    count(*) FILTER (kind = 'lapsed') AS lapsed_cnt
FROM flows
WHERE m <= DATE '2021-09-01'
GROUP BY ALL
