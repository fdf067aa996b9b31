SELECT buid, ym,
    (SELECT count(*) FROM lookbacks l WHERE l.buid = c.buid AND l.m = c.m) AS lookback_cnt,
    all_cnt, recur_cnt, rcr
FROM closes c
WHERE ym BETWEEN '2017-09' AND '2021-08'
