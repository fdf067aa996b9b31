SELECT buid, coalesce(all_cnt, 0) AS all_cnt, coalesce(recur_cnt, 0) AS recur_cnt,
    coalesce(rcr, 0) AS rcr
FROM asked_businesses LEFT JOIN (FROM series WHERE ym = '2021-09') USING (buid)
