SELECT buid, count(DISTINCT piid) FILTER (is_old) AS all_before, count(DISTINCT piid) AS all_after,
    count(DISTINCT l.piid) FILTER (is_old) AS recur_before, count(DISTINCT l.piid) AS recur_after
FROM (
    SELECT buid, piid, true AS is_old FROM month_set
    UNION ALL
    SELECT buid, piid, false
    FROM txn_feed
    WHERE received_at::DATE = '2021-09-21' AND buid IS NOT NULL AND piid IS NOT NULL
)
LEFT JOIN lookback_set l USING (buid, piid)
GROUP BY buid
