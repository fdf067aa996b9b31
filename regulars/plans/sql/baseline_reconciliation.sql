SELECT buid, count(*) FILTER (f.piid = t.piid) AS both_cnt,
    count(*) FILTER (t.piid IS NULL) AS file_only_cnt,
    count(*) FILTER (f.piid IS NULL) AS table_only_cnt,
    count(*) FILTER (f.piid = c.piid) AS file_recur_cnt,
    count(*) FILTER (t.piid = c.piid) AS table_recur_cnt
FROM baseline f FULL JOIN lookback_set t USING (buid, piid) LEFT JOIN month_set c USING (buid, piid)
GROUP BY buid
