WITH asked AS (
    SELECT request_id, buid, requested_at, date_trunc('month', requested_at)::DATE AS own_m
    FROM access_requests
    WHERE kind = 'ratio'
),
versions AS (
    SELECT buid, piid, date_trunc('month', tdate)::DATE AS m,
        coalesce(received_at, '-infinity') AS came,
        coalesce((
            SELECT min(later.received_at) FROM txn_feed later
            WHERE later.id = v.id AND coalesce(later.seq > v.seq, true)
        ), 'infinity') AS went
    FROM (FROM txn_feed UNION ALL BY NAME FROM txns) v
    WHERE id IS NOT NULL
),
readings AS (
    SELECT request_id, buid, m, m = own_m AS is_own,
        least(requested_at, m + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND) AS t
    FROM asked JOIN (SELECT DISTINCT buid, m FROM versions) USING (buid)
    WHERE m <= own_m
),
standings AS (
    SELECT r.buid, r.m, r.t, v.piid, bool_or(v.m < r.m) AS is_known
    FROM (SELECT DISTINCT buid, m, t FROM readings) r JOIN versions v USING (buid)
    WHERE v.came <= r.t AND r.t < v.went AND v.m BETWEEN r.m - INTERVAL 12 MONTH AND r.m
    GROUP BY r.buid, r.m, r.t, v.piid
    HAVING bool_or(v.m = r.m)
),
points AS (
    SELECT request_id, m, is_own, customers, recurrent, recurrent / greatest(customers, 1) AS share
    FROM readings JOIN (
        SELECT buid, m, t, count(piid) AS customers, count(piid) FILTER (is_known) AS recurrent
        FROM standings
        GROUP BY buid, m, t
    ) USING (buid, m, t)
    WHERE customers > 0 OR NOT is_own
)
SELECT request_id, coalesce(max(customers) FILTER (is_own), 0) AS all_cnt,
    coalesce(max(recurrent) FILTER (is_own), 0) AS recur_cnt,
    coalesce(max(share) FILTER (is_own), 0) AS rcr,
    map_from_entries(coalesce(list((strftime(m, '%Y-%-m'), share)) FILTER (m IS NOT NULL), []))
        AS history
FROM asked LEFT JOIN points USING (request_id)
GROUP BY request_id
