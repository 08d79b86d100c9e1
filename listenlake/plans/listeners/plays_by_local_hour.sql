-- Each listener's plays per hour of the day in New York.
SELECT listener_id, hour(timezone('America/New_York', played_at))::INT AS hour, count(*) AS plays,
       row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, hour) = 1 AS is_peak
FROM plays
GROUP BY listener_id, hour
