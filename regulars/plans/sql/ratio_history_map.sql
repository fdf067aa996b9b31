SELECT buid, map_from_entries(list((strftime(m, '%Y-%-m'), rcr))) AS history,
    count(*)::INT AS month_cnt, strftime(max(m), '%Y-%-m') AS latest_label
FROM series
WHERE ym <= '2021-09'
GROUP BY buid
