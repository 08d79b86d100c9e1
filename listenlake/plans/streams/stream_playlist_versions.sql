-- The last listed name and version of every playlist.
SELECT listener_id, playlist_id, max(playlist_name) FILTER (age = 1) AS playlist_name,
       max(snapshot_id) FILTER (age = 1) AS snapshot_id, count(DISTINCT snapshot_id) AS versions,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (${listed_playlists})
GROUP BY listener_id, playlist_id
