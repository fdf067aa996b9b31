WITH fed AS (
    SELECT buid, piid, date_trunc('month', tdate)::DATE AS m
    FROM txn_feed
    WHERE tdate IS NOT NULL AND buid IS NOT NULL AND piid IS NOT NULL
),
members AS (FROM fed UNION SELECT buid, piid, m FROM purchases)
SELECT a.buid, strftime(a.m, '%Y-%m') AS ym, count(DISTINCT a.piid) AS all_cnt,
    count(DISTINCT b.piid) AS recur_cnt, recur_cnt / all_cnt AS rcr
FROM (FROM members SEMI JOIN fed USING (buid, m)) a
LEFT JOIN members b
    ON a.buid = b.buid AND a.piid = b.piid AND b.m >= a.m - INTERVAL 12 MONTH AND b.m < a.m
GROUP BY 1, 2
