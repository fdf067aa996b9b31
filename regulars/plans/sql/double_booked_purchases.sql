SELECT *, lag(id) OVER alike AS previous_id, lag(tdate) OVER alike AS previous_tdate
FROM txns
WHERE amt IS NOT NULL AND tdate IS NOT NULL AND buid IS NOT NULL AND piid IS NOT NULL
WINDOW alike AS (PARTITION BY buid, piid, amt ORDER BY tdate, id)
QUALIFY tdate <= previous_tdate + INTERVAL 60 SECOND
