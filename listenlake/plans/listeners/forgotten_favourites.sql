-- Songs played five times or more, but not in the 90 days up to the listener's latest play.
SELECT listener_id, track_name, artist_name, count(*) AS plays, max(played_at) AS last_played_at,
       (timezone('UTC', max(active_at))::DATE - timezone('UTC', max(played_at))::DATE)::INT
           AS idle_days
FROM (SELECT *, max(played_at) OVER (PARTITION BY listener_id) AS active_at FROM plays)
WHERE track_name IS NOT NULL AND artist_name IS NOT NULL
GROUP BY listener_id, track_name, artist_name
HAVING count(*) >= 5 AND idle_days >= 90
