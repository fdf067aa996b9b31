SELECT * EXCLUDE (m) FROM customer_months
