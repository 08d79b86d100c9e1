-- Plays and skips after the history load.
WITH loaded AS (
    SELECT *, master_metadata_track_name AS track_name,
           master_metadata_album_album_name AS album_name,
           master_metadata_album_artist_name AS artist_names
    FROM (${new_records})
)
SELECT * FROM (${listens})
UNION ALL BY NAME
SELECT target, listener_id, played_at, track_id, track_name, album_name, artist_names, ms_played,
       platform, conn_country, artist_names AS artist_name,
       coalesce(ms_played, 0) / 1000 AS duration_s
FROM loaded WHERE target = 'plays'
UNION ALL BY NAME
SELECT target, listener_id, played_at, track_id, track_name, album_name, artist_names, ms_played,
       platform, conn_country, reason_start, reason_end, shuffle, offline, incognito_mode
FROM loaded WHERE target = 'past_skips'
