SELECT ym, buid, piid, is_recurrent FROM current_customer_months WHERE ym >= '2021-09'
