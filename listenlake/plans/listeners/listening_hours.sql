-- Hours by stored duration and by time heard, per listener and overall.
WITH totals AS (
    SELECT listener_id, count(*) AS plays, sum(${duration_ms}) AS ms, sum(ms_played) AS heard_ms
    FROM plays GROUP BY ROLLUP (listener_id)
)
SELECT listener_id, plays, hours, ${rounded_hours} AS heard_hours
FROM (SELECT listener_id, plays, ${rounded_hours} AS hours, heard_ms AS ms FROM totals)
