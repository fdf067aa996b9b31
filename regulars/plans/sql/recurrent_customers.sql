SELECT buid, piid FROM purchases WHERE ym = '2021-09'
INTERSECT
SELECT buid, piid FROM purchases WHERE ym BETWEEN '2020-09' AND '2021-08'
