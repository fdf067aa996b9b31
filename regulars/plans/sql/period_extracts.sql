SELECT period_name, txns.*
FROM txns
JOIN (
    VALUES ('day', DATE '2021-09-20', DATE '2021-09-21'),
        ('month', DATE '2021-09-01', DATE '2021-10-01'),
        ('previous_month', DATE '2021-08-01', DATE '2021-09-01'),
        ('lookback', DATE '2020-09-01', DATE '2021-09-01')
) periods(period_name, starts, ends) ON tdate >= starts AND tdate < ends
