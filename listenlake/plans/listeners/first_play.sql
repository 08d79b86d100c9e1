-- Each listener's earliest play.
SELECT listener_id, played_at, track_id, track_name, artist_name, album_name
FROM plays
QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY played_at, track_id) = 1
