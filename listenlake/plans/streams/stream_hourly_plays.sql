-- Polled plays and their listeners per clock hour.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', played_at))) AS hour_start,
       count(*) AS plays, count(DISTINCT listener_id) AS listeners
FROM (${polled_plays})
GROUP BY ALL
