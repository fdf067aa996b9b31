WITH compared AS (
    SELECT a.buid, a.ym, a.all_cnt, a.recur_cnt, a.rcr,
        max(b.rcr) FILTER (b.m = a.m - INTERVAL 1 MONTH) AS prev_month_rcr,
        max(b.rcr) FILTER (b.m = a.m - INTERVAL 12 MONTH) AS prev_year_rcr,
        sum(b.recur_cnt) / sum(b.all_cnt) AS norm_rcr
    FROM series a
    LEFT JOIN series b ON a.buid = b.buid AND b.m >= a.m - INTERVAL 12 MONTH AND b.m < a.m
    GROUP BY ALL
)
SELECT * EXCLUDE (z), CASE WHEN z < -3 THEN 'drop' WHEN z > 3 THEN 'rise' ELSE 'none' END AS alert
FROM (
    SELECT *, CASE WHEN norm_rcr > 0 AND norm_rcr < 1
        THEN round((rcr - norm_rcr) / sqrt(norm_rcr * (1 - norm_rcr) / all_cnt), 6) END AS z
    FROM compared
)
