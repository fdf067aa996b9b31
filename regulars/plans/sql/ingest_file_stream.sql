SELECT *, strftime(tdate, '%Y-%m') AS ym FROM line_winners
