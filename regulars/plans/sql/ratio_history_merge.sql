SELECT buid, ym, coalesce(live.rcr, s.rcr) AS rcr, if(live.rcr IS NULL, 'saved', 'live') AS origin,
    row_number() OVER (PARTITION BY buid ORDER BY ym)::INT AS pos
FROM valid_saved s FULL JOIN (FROM series WHERE ym = '2021-09') live USING (buid, ym)
