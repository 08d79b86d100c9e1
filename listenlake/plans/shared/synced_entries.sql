-- The valid items of the listed version of every new or changed playlist.
WITH items AS (
    SELECT l.listener_id, l.playlist_id, l.playlist_name, l.snapshot_id,
           unnest(items).added_at AS time_text, unnest(items).item AS track
    FROM (${playlists_to_fetch}) l
    JOIN (${pages_read}) p ON p.listener_id = l.listener_id AND p.playlist_id = l.playlist_id
                          AND p.snapshot_id IS NOT DISTINCT FROM l.snapshot_id
    WHERE state IN ('new', 'changed')
)
SELECT listener_id, playlist_id, playlist_name, snapshot_id, ${instant} AS added_at,
       ${track_columns}
FROM items
WHERE track.id <> ''
