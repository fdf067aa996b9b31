SELECT row_number() OVER ranking::INT AS pos, buid, piid, request_cnt,
    (SELECT count(*) FROM txns t WHERE t.buid = c.buid AND t.piid = c.piid) AS txn_cnt,
    sum(request_cnt) OVER ranking / sum(request_cnt) OVER () AS hit_share
FROM (
    SELECT buid, piid, count(*) AS request_cnt
    FROM pair_requests
    WHERE buid IS NOT NULL AND piid IS NOT NULL
    GROUP BY ALL
) c
WINDOW ranking AS (ORDER BY request_cnt DESC, buid, piid)
ORDER BY pos
LIMIT 100
