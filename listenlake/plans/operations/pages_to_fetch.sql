-- The first unread page of every new or changed playlist whose pages are incomplete.
SELECT l.listener_id, l.playlist_id, l.snapshot_id, coalesce(pages_read, 0) AS page_no
FROM (${playlists_to_fetch}) l
LEFT JOIN (${playlist_page_check}) p
    ON p.listener_id = l.listener_id AND p.playlist_id = l.playlist_id
   AND p.snapshot_id IS NOT DISTINCT FROM l.snapshot_id
WHERE state IN ('new', 'changed') AND complete IS NOT TRUE
