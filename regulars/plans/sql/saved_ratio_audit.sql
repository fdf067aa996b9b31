SELECT buid, ym, s.rcr AS saved_rcr, c.rcr AS computed_rcr,
    CASE WHEN s.rcr IS NULL THEN 'missing' WHEN c.rcr IS NULL THEN 'orphan'
        WHEN abs(s.rcr - c.rcr) <= 1e-6 THEN 'match' ELSE 'differs' END AS finding
FROM valid_saved s FULL JOIN closes c USING (buid, ym)
WHERE ym < '2021-09'
