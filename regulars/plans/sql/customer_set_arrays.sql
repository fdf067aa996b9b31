SELECT buid, list(piid ORDER BY piid) AS all_piids,
    coalesce(list(piid ORDER BY piid) FILTER (is_recurrent), []) AS recur_piids,
    count(*) AS all_cnt, count(*) FILTER (is_recurrent) AS recur_cnt
FROM month_set
GROUP BY buid
