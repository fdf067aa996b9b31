WITH members AS (
    SELECT DISTINCT buid, piid, date_trunc('month', tdate) AS m
    FROM (FROM line_winners UNION ALL FROM txns ANTI JOIN line_winners USING (id))
    WHERE tdate IS NOT NULL AND buid IS NOT NULL AND piid IS NOT NULL
)
SELECT a.buid, strftime(a.m, '%Y-%m') AS ym, count(DISTINCT a.piid) AS all_cnt,
    count(DISTINCT b.piid) AS recur_cnt, recur_cnt / all_cnt AS rcr
FROM members a
LEFT JOIN members b
    ON a.buid = b.buid AND a.piid = b.piid AND b.m >= a.m - INTERVAL 12 MONTH AND b.m < a.m
GROUP BY 1, 2
