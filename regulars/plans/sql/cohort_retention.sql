WITH cohorts AS (
    SELECT buid, piid, min(m) AS first_m, count(*) OVER (PARTITION BY buid, min(m)) AS cohort_cnt
    FROM pair_months
    GROUP BY buid, piid
)
SELECT buid, strftime(first_m, '%Y-%m') AS cohort_ym,
    date_diff('month', first_m, m)::INT AS age_months, cohort_cnt, count(*) AS active_cnt,
    count(*) / cohort_cnt AS retention
FROM cohorts JOIN pair_months USING (buid, piid)
GROUP BY 1, 2, 3, 4
