SELECT id, amt, tdate, buid, piid FROM current_txns WHERE year(tdate) = 2021
