SELECT buid, piid, strftime(last_m, '%Y-%m') AS last_ym FROM lookback_set
