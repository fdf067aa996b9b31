WITH pairs AS (
    SELECT buid, lead(m) OVER months IS NOT NULL AS is_back,
        date_diff('month', m, coalesce(lead(m) OVER months, DATE '2021-08-01'))::INT AS duration
    FROM pair_months
    WHERE ym < '2021-09'
    WINDOW months AS (PARTITION BY buid, piid ORDER BY m)
    QUALIFY row_number() OVER months = 1
),
steps AS (
    SELECT d.buid, d.duration AS duration_months, count(*) AS at_risk_cnt,
        count(*) FILTER (p.is_back AND p.duration = d.duration) AS return_cnt
    FROM (SELECT DISTINCT buid, duration FROM pairs WHERE is_back) d
    JOIN pairs p ON p.buid = d.buid AND p.duration >= d.duration
    GROUP BY ALL
)
SELECT *, 1 - product(1 - return_cnt / at_risk_cnt)
    OVER (PARTITION BY buid ORDER BY duration_months) AS returned_share
FROM steps
