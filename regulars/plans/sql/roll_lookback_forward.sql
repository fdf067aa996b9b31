SELECT buid, piid,
    CASE WHEN min(ym) = '2021-08' THEN 'entered' WHEN max(ym) = '2020-08' THEN 'expired'
        ELSE 'kept' END AS change_kind,
    max(ym) AS last_ym
FROM purchases
WHERE ym BETWEEN '2020-08' AND '2021-08'
GROUP BY buid, piid
