SELECT buid, piid, is_recurrent, min(tdate) >= DATE '2021-09-20' AS is_added
FROM purchases JOIN month_set USING (buid, piid, ym)
WHERE tdate < DATE '2021-09-21'
GROUP BY buid, piid, is_recurrent
