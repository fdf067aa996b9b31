SELECT buid, ym, lookback_months, count(*) AS all_cnt, count(*) FILTER (is_known) AS recur_cnt,
    recur_cnt / all_cnt AS rcr
FROM (
    SELECT *, EXISTS (
        FROM pair_months b
        WHERE a.buid = b.buid AND a.piid = b.piid
            AND date_diff('month', b.m, a.m) BETWEEN 1 AND lookback_months
    ) AS is_known
    FROM pair_months a, unnest([1, 3, 6, 12, 24]) l(lookback_months)
)
GROUP BY buid, ym, lookback_months
