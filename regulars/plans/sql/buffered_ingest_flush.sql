SELECT * FROM current_txns
