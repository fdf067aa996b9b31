SELECT buid, ym, all_cnt, recur_cnt, if(all_cnt = 0, 0, recur_cnt / all_cnt) AS rcr
FROM month_end_series
WHERE m + INTERVAL 1 MONTH <= (SELECT max(received_at) FROM txn_feed)
