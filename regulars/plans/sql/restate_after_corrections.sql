SELECT buid, ym, coalesce(o.all_cnt, 0) AS old_all_cnt, coalesce(o.recur_cnt, 0) AS old_recur_cnt,
    coalesce(n.all_cnt, 0) AS new_all_cnt, coalesce(n.recur_cnt, 0) AS new_recur_cnt,
    n.rcr AS new_rcr
FROM series o FULL JOIN current_series n USING (buid, ym)
WHERE old_all_cnt <> new_all_cnt OR old_recur_cnt <> new_recur_cnt
