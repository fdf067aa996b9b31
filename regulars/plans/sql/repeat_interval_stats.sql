SELECT buid, count(*) AS gap_cnt, avg(gap) AS mean_days,
    list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_days,
    list(gap ORDER BY gap)[(count(*) * 9 + 9) // 10] AS p90_days,
    count(*) FILTER (gap > 365) AS over_year_cnt
FROM (
    SELECT buid, (visit - lag(visit) OVER (PARTITION BY buid, piid ORDER BY visit))::INT AS gap
    FROM (SELECT DISTINCT buid, piid, tdate::DATE AS visit FROM purchases)
)
WHERE gap IS NOT NULL
GROUP BY buid
