-- Synced versions after the sync. A stored playlist keeps its name.
WITH synced AS (
    SELECT DISTINCT listener_id, playlist_id, playlist_name, snapshot_id FROM (${synced_entries})
)
SELECT * FROM playlist_snapshots ANTI JOIN synced USING (listener_id, playlist_id)
UNION ALL
SELECT listener_id, playlist_id,
       CASE WHEN old.last_updated IS NULL THEN synced.playlist_name ELSE old.playlist_name END,
       synced.snapshot_id, TIMESTAMPTZ '2026-01-01 00:00:00Z'
FROM synced LEFT JOIN playlist_snapshots old USING (listener_id, playlist_id)
