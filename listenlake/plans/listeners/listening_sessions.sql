-- Sessions of plays and skips.
WITH marked AS (
    SELECT *,
           coalesce(played_at - lag(played_at) OVER in_time > INTERVAL 30 MINUTE, true) AS starts
    FROM (${listens})
    WINDOW in_time AS (PARTITION BY listener_id ORDER BY played_at)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY listener_id ORDER BY played_at)
                  AS session_no
    FROM marked
)
SELECT listener_id, session_no, min(played_at) AS first_at, max(played_at) AS last_at,
       count(*) FILTER (target = 'plays') AS plays, count(*) FILTER (target <> 'plays') AS skips,
       count(DISTINCT track_id) AS tracks
FROM numbered
GROUP BY ALL
