-- Steps that the statements in sql/ build on. They favour plain joins over the plans that Spark
-- runs, so that the two are unlikely to share a mistake. A month m is the date of its first day.
WITH dated AS (
    SELECT *, date_trunc('month', tdate)::DATE AS m, strftime(tdate, '%Y-%m') AS ym
    FROM txns
    WHERE tdate IS NOT NULL AND buid IS NOT NULL
),
purchases AS (SELECT * FROM dated WHERE piid IS NOT NULL),
pair_months AS (SELECT buid, piid, m, ym, count(*) AS txn_cnt FROM purchases GROUP BY ALL),
customer_months AS (
    SELECT a.*, coalesce(sum(b.txn_cnt), 0)::BIGINT AS prior_txn_cnt,
        count(b.m)::INT AS prior_month_cnt, count(b.m) > 0 AS is_recurrent
    FROM pair_months a
    LEFT JOIN pair_months b
        ON a.buid = b.buid AND a.piid = b.piid AND b.m >= a.m - INTERVAL 12 MONTH AND b.m < a.m
    GROUP BY ALL
),
series AS (
    SELECT buid, m, ym, count(*) AS all_cnt, count(*) FILTER (is_recurrent) AS recur_cnt,
        recur_cnt / all_cnt AS rcr
    FROM customer_months
    GROUP BY buid, m, ym
),
closes AS (
    SELECT buid, m, ym, coalesce(all_cnt, 0) AS all_cnt, coalesce(recur_cnt, 0) AS recur_cnt,
        coalesce(rcr, 0) AS rcr
    FROM (SELECT DISTINCT buid, m, ym FROM dated) LEFT JOIN series USING (buid, m, ym)
),
lookbacks AS (
    SELECT buid, piid, (p.m + to_months(ahead::INT))::DATE AS m, sum(txn_cnt) AS txn_cnt,
        max(p.m) AS last_m
    FROM pair_months p, range(1, 13) r(ahead)
    GROUP BY 1, 2, 3
),
lookback_set AS (SELECT * FROM lookbacks WHERE m = DATE '2021-09-01'),
month_set AS (SELECT * FROM customer_months WHERE ym = '2021-09'),
feed_winners AS (
    SELECT * FROM txn_feed WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
current_txns AS (
    SELECT id, amt, tdate, buid, piid, seq FROM feed_winners
    UNION ALL
    SELECT *, NULL FROM txns WHERE id NOT IN (SELECT id FROM feed_winners)
),
current_pair_months AS (
    SELECT DISTINCT buid, piid, date_trunc('month', tdate)::DATE AS m,
        strftime(tdate, '%Y-%m') AS ym
    FROM current_txns
    WHERE tdate IS NOT NULL AND buid IS NOT NULL AND piid IS NOT NULL
),
current_customer_months AS (
    SELECT *, EXISTS (
        FROM current_pair_months b
        WHERE a.buid = b.buid AND a.piid = b.piid AND b.m >= a.m - INTERVAL 12 MONTH AND b.m < a.m
    ) AS is_recurrent
    FROM current_pair_months a
),
current_series AS (
    SELECT buid, ym, count(*) AS all_cnt, count(*) FILTER (is_recurrent) AS recur_cnt,
        recur_cnt / all_cnt AS rcr
    FROM current_customer_months
    GROUP BY buid, ym
),
month_end_txns AS (
    SELECT m::DATE AS m, v.*
    FROM (
        SELECT unnest(generate_series(
            TIMESTAMP '2021-09-01', greatest(max(received_at), '2021-12-01'), INTERVAL 1 MONTH
        )) AS m
        FROM txn_feed
    )
    JOIN (FROM txn_feed UNION ALL BY NAME FROM txns) v
        ON v.id IS NOT NULL AND coalesce(v.received_at < m + INTERVAL 1 MONTH, true)
    QUALIFY row_number() OVER (PARTITION BY m, id ORDER BY seq DESC NULLS LAST) = 1
),
month_end_series AS (
    SELECT a.buid, a.m, strftime(a.m, '%Y-%m') AS ym, count(DISTINCT a.piid) AS all_cnt,
        count(DISTINCT b.piid) AS recur_cnt
    FROM (SELECT DISTINCT m, buid, piid FROM month_end_txns WHERE date_trunc('month', tdate) = m) a
    LEFT JOIN month_end_txns b ON a.m = b.m AND a.buid = b.buid AND a.piid = b.piid
        AND b.tdate >= b.m - INTERVAL 12 MONTH AND b.tdate < b.m
    WHERE a.buid IS NOT NULL
    GROUP BY a.buid, a.m
),
messages AS (SELECT DISTINCT *, try(decode(msg_value)) AS raw_line FROM txn_messages),
parsed AS (
    SELECT raw_line, nullif(f[1], '') AS id,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INT) END AS amt,
        CASE WHEN strftime(try_cast(f[3] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[3]
            AND regexp_matches(f[3], '^[0-9]{4}-') AND f[3] >= '0001'
            THEN try_cast(f[3] AS TIMESTAMP) END AS tdate,
        nullif(f[4], '') AS buid, nullif(f[5], '') AS piid,
        NOT list_contains(f, '') AND amt IS NOT NULL AND tdate IS NOT NULL AS is_valid
    FROM (
        SELECT raw_line, string_split(raw_line, '|') AS f
        FROM (SELECT raw_line FROM txn_lines UNION SELECT raw_line FROM messages)
    )
    WHERE len(f) = 5
),
valid_lines AS (SELECT * FROM txn_lines JOIN parsed USING (raw_line) WHERE is_valid),
line_winners AS (
    SELECT id, amt, tdate, buid, piid
    FROM valid_lines
    QUALIFY line_seq = max(line_seq) OVER (PARTITION BY id)
),
baseline AS (
    SELECT DISTINCT f[1] AS buid, f[2] AS piid
    FROM (SELECT string_split(raw_line, '|') AS f FROM lookback_lines)
    WHERE len(f) = 2 AND NOT list_contains(f, '')
),
saved AS (
    SELECT *,
        CASE WHEN regexp_full_match(month_label, '[0-9]{4}-([1-9]|10|11|12)')
            THEN month_label[1:5] || lpad(month_label[6:], 2, '0') END AS ym,
        CASE WHEN regexp_full_match(ratio_text, '([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND try_cast(ratio_text AS DOUBLE) <= 1 THEN try_cast(ratio_text AS DOUBLE) END AS rcr
    FROM saved_ratios
),
valid_saved AS (SELECT * FROM saved WHERE ym IS NOT NULL AND rcr IS NOT NULL),
pair_requests AS (SELECT * FROM access_requests WHERE kind = 'pair'),
asked_businesses AS (
    SELECT DISTINCT buid FROM access_requests WHERE kind = 'ratio' AND buid IS NOT NULL
),
sized_set AS (SELECT buid, piid, count(*) OVER (PARTITION BY buid) AS size FROM lookback_set),
shared_sets AS (
    SELECT a.buid AS buid_a, b.buid AS buid_b, count(*) AS shared_cnt,
        max(a.size + b.size) - count(*) AS union_cnt
    FROM sized_set a JOIN sized_set b ON a.piid = b.piid AND a.buid < b.buid
    GROUP BY 1, 2
)
