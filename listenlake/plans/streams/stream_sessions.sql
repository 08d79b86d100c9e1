-- The sessions of polled plays.
WITH marked AS (
    SELECT listener_id, played_at,
           coalesce(played_at - lag(played_at) OVER in_time > INTERVAL 30 MINUTE, true) AS starts
    FROM (${polled_plays})
    WINDOW in_time AS (PARTITION BY listener_id ORDER BY played_at)
)
SELECT listener_id, min(played_at) AS first_at, max(played_at) AS last_at, count(*) AS plays
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY listener_id ORDER BY played_at) AS session_no
      FROM marked)
GROUP BY listener_id, session_no
