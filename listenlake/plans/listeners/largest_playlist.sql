-- Each listener's playlist with the most entries.
SELECT listener_id, playlist_id, min(playlist_name) AS playlist_name, count(*) AS entries
FROM playlist_tracks
GROUP BY listener_id, playlist_id
QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY entries DESC, playlist_id) = 1
