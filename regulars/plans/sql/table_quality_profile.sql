WITH lookalikes AS (
    SELECT piid
    FROM (SELECT DISTINCT piid FROM txns WHERE piid IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY translate(
        trim(piid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )) > 1
)
SELECT coalesce(strftime(tdate, '%Y-%m'), 'none') AS ym, count(*) AS txn_cnt,
    count(*) - count(amt) AS null_amt_cnt, count(*) - count(buid) AS null_buid_cnt,
    count(*) - count(t.piid) AS null_piid_cnt,
    count(*) FILTER (tdate IS NULL OR buid IS NULL OR t.piid IS NULL) AS unusable_cnt,
    count(l.piid) AS lookalike_cnt
FROM txns t LEFT JOIN lookalikes l ON t.piid = l.piid
GROUP BY 1
