SELECT 'lpi' AS set_name, '2021-09' AS ym, buid, piid FROM baseline
UNION ALL
SELECT 'all_pi', ym, buid, piid FROM month_set
UNION ALL
SELECT 'recur_pi', ym, buid, piid FROM month_set JOIN baseline USING (buid, piid)
