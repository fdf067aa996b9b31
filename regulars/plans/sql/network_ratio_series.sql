WITH visits AS (SELECT DISTINCT piid, m, ym FROM purchases)
SELECT *
FROM (
    SELECT ym, count(*) AS business_cnt, sum(all_cnt)::BIGINT AS pair_cnt,
        sum(recur_cnt)::BIGINT AS recur_cnt, sum(recur_cnt) / sum(all_cnt) AS pooled_rcr,
        avg(rcr) AS mean_rcr
    FROM series
    GROUP BY ym
)
JOIN (
    SELECT a.ym, count(DISTINCT a.piid) AS customer_cnt,
        count(DISTINCT b.piid) AS known_customer_cnt
    FROM visits a
    LEFT JOIN visits b ON a.piid = b.piid AND b.m >= a.m - INTERVAL 12 MONTH AND b.m < a.m
    GROUP BY a.ym
) USING (ym)
