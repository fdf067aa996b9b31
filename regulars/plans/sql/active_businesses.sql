SELECT buid, (SELECT count(*) FROM lookback_set l WHERE l.buid = c.buid) AS lookback_cnt,
    all_cnt, recur_cnt, rcr
FROM closes c
WHERE ym = '2021-09'
