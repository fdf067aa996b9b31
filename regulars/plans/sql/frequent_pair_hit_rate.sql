WITH asked AS (
    SELECT requested_at::DATE AS request_day, buid, piid
    FROM pair_requests
    WHERE buid IS NOT NULL AND piid IS NOT NULL
),
kept AS (
    SELECT d.request_day, buid, piid, true AS is_kept
    FROM (SELECT DISTINCT request_day FROM asked) d
    JOIN asked a ON a.request_day BETWEEN d.request_day - 7 AND d.request_day - 1
    GROUP BY d.request_day, buid, piid
    QUALIFY row_number() OVER (PARTITION BY d.request_day ORDER BY count(*) DESC, buid, piid) <= 100
)
SELECT request_day, count(*) AS request_cnt, count(is_kept) AS hit_cnt,
    hit_cnt / request_cnt AS hit_share
FROM asked LEFT JOIN kept USING (request_day, buid, piid)
GROUP BY request_day
