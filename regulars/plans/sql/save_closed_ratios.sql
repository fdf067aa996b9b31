SELECT buid, month_label, coalesce(c.rcr, s.rcr) AS rcr,
    CASE WHEN c.rcr IS NULL THEN 'kept' WHEN ratio_text IS NULL THEN 'inserted'
        ELSE 'replaced' END AS change_kind
FROM saved s
FULL JOIN (SELECT buid, '2021-8' AS month_label, rcr FROM closes WHERE ym = '2021-08') c
    USING (buid, month_label)
