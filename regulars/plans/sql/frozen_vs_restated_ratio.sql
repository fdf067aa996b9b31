SELECT buid, ym, coalesce(f.all_cnt, 0) AS frozen_cnt, f.recur_cnt / f.all_cnt AS frozen_rcr,
    coalesce(r.all_cnt, 0) AS restated_cnt, r.rcr AS restated_rcr
FROM (FROM month_end_series WHERE all_cnt > 0) f FULL JOIN current_series r USING (buid, ym)
WHERE ym BETWEEN '2021-09' AND '2021-12'
