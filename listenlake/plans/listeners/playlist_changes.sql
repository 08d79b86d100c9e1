-- Tracks whose number differs between a stored playlist and its newest complete version.
WITH readable AS (${pages_read}),
newest AS (
    SELECT listener_id, playlist_id, snapshot_id AS newest_id
    FROM readable WHERE page_no = 0
    QUALIFY row_number() OVER (PARTITION BY listener_id, playlist_id
                               ORDER BY fetched_at DESC, response_id DESC) = 1
), whole AS (
    SELECT * FROM readable JOIN newest USING (listener_id, playlist_id)
    WHERE snapshot_id IS NOT DISTINCT FROM newest_id
    QUALIFY bool_or(is_final) OVER (PARTITION BY listener_id, playlist_id)
), entries AS (
    SELECT listener_id, playlist_id, unnest(items).item.id AS track_id, true AS landed FROM whole
    UNION ALL
    SELECT listener_id, playlist_id, track_id, false
    FROM playlist_tracks SEMI JOIN whole USING (listener_id, playlist_id)
)
SELECT listener_id, playlist_id, track_id, count(*) FILTER (NOT landed) AS stored_count,
       count(*) FILTER (landed) AS landed_count,
       if(landed_count > stored_count, 'added', 'removed') AS change
FROM entries
WHERE track_id <> ''
GROUP BY listener_id, playlist_id, track_id
HAVING stored_count <> landed_count
