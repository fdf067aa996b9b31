SELECT buid, piid, min(tdate) FILTER (ym = '2021-09') AS first_tdate,
    max(tdate) FILTER (ym < '2020-09') AS previous_tdate
FROM purchases SEMI JOIN (FROM month_set WHERE NOT is_recurrent) USING (buid, piid)
GROUP BY buid, piid
