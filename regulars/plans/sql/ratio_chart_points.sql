SELECT buid, ym, coalesce(all_cnt, 0) AS all_cnt, coalesce(recur_cnt, 0) AS recur_cnt, rcr
FROM (
    SELECT buid, strftime(m, '%Y-%m') AS ym
    FROM asked_businesses,
        generate_series(DATE '2017-09-01', DATE '2021-09-01', INTERVAL 1 MONTH) s(m)
)
LEFT JOIN series USING (buid, ym)
