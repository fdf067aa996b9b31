SELECT buid, ym, all_cnt, recur_cnt, rcr FROM series
