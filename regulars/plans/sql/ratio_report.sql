WITH shown AS (
    SELECT buid, ym, CASE WHEN all_cnt > 0
        THEN ((recur_cnt * 20000 + all_cnt) // (2 * all_cnt) * 0.0001)::VARCHAR END AS live_text
    FROM closes
    WHERE ym = '2021-09'
    ORDER BY buid
    LIMIT 5
),
histories AS (
    SELECT buid, string_agg(
        ym || '=' || coalesce(live_text, ratio_text::DECIMAL(30, 25)::DECIMAL(5, 4)::VARCHAR),
        ', ' ORDER BY ym
    ) AS history_text
    FROM valid_saved FULL JOIN (FROM shown WHERE live_text IS NOT NULL) USING (buid, ym)
    GROUP BY buid
)
SELECT buid, coalesce(live_text, '0.0000') AS current_text,
    coalesce(history_text, '') AS history_text
FROM shown LEFT JOIN histories USING (buid)
