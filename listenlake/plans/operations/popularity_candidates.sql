-- The spellings in plays, and in playlists that do not have exactly 100 tracks.
WITH mentions AS (
    SELECT track_id, track_name, artist_names FROM plays
    UNION ALL
    SELECT track_id, track_name, artist_names FROM playlist_tracks
    QUALIFY count(track_id) OVER (PARTITION BY listener_id, playlist_id) <> 100
)
SELECT DISTINCT *, track_id NOT IN (SELECT track_id FROM stream_counts) AS is_new
FROM mentions
WHERE track_id IS NOT NULL
