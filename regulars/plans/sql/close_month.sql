SELECT buid, max(rcr) FILTER (ym = '2021-08') AS closed_rcr,
    (SELECT count(*) FROM lookback_set l WHERE l.buid = c.buid) AS lookback_cnt,
    coalesce(max(all_cnt) FILTER (ym = '2021-09'), 0) AS all_cnt,
    coalesce(max(recur_cnt) FILTER (ym = '2021-09'), 0) AS recur_cnt
FROM closes c
WHERE ym BETWEEN '2020-09' AND '2021-09'
GROUP BY buid
