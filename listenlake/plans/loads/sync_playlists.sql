-- Playlist entries after the sync.
WITH synced AS (${synced_entries})
SELECT * FROM playlist_tracks ANTI JOIN synced USING (listener_id, playlist_id)
UNION ALL BY NAME
SELECT * EXCLUDE (snapshot_id, artist_name) FROM synced
