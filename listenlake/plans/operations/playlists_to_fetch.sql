-- The state of every listed playlist.
SELECT listener_id, playlist_id, listed.playlist_name, listed.snapshot_id,
       old.snapshot_id AS stored_snapshot_id,
       CASE WHEN NOT owned THEN 'not_owned'
            WHEN listed.snapshot_id IS NOT DISTINCT FROM old.snapshot_id THEN 'unchanged'
            WHEN old.last_updated IS NULL THEN 'new'
            ELSE 'changed' END AS state
FROM (${listed_playlists}) listed
LEFT JOIN playlist_snapshots old USING (listener_id, playlist_id)
WHERE age = 1
