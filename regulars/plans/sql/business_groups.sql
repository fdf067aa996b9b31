WITH RECURSIVE links AS (
    SELECT unnest([buid_a, buid_b]) AS here, unnest([buid_b, buid_a]) AS there
    FROM shared_sets
    WHERE shared_cnt >= 2 AND 50 * shared_cnt >= union_cnt
),
reached(buid, other) AS (
    SELECT DISTINCT buid, buid FROM lookback_set
    UNION
    SELECT buid, there FROM reached JOIN links ON here = other
)
SELECT buid, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY buid
