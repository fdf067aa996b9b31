WITH old AS (SELECT id, buid, piid, m FROM purchases SEMI JOIN feed_winners USING (id)),
new AS (
    SELECT id, buid, piid, date_trunc('month', tdate)::DATE AS m
    FROM feed_winners
    WHERE tdate IS NOT NULL AND buid IS NOT NULL AND piid IS NOT NULL
)
SELECT buid, strftime(m + to_months(ahead::INT), '%Y-%m') AS ym, count(DISTINCT id) AS id_cnt,
    min(ahead) = 0 AS is_direct
FROM ((FROM old EXCEPT FROM new) UNION (FROM new EXCEPT FROM old)), range(13) r(ahead)
GROUP BY 1, 2
