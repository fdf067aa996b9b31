SELECT buid, ym, rcr, size_band, count(*) OVER peers AS peer_cnt,
    (rank() OVER (peers ORDER BY rcr) - 1) / peer_cnt AS below_share,
    median(rcr) OVER peers AS peer_median
FROM (SELECT *, length(all_cnt::VARCHAR)::INT AS size_band FROM series)
WINDOW peers AS (PARTITION BY ym, size_band)
