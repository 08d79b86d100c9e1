-- The 500 most played tracks, with their figures from the other tables.
SELECT track_id, count(*) AS plays,
       (SELECT count(*) FROM past_skips s WHERE s.track_id = p.track_id) AS skips,
       (SELECT count(*)
        FROM playlist_tracks e JOIN playlist_snapshots USING (listener_id, playlist_id)
        WHERE e.track_id = p.track_id) AS synced_entries,
       (SELECT max(c.stream_count) FROM stream_counts c WHERE c.track_id = p.track_id)
           AS stream_count
FROM plays p
GROUP BY track_id
ORDER BY count(*) DESC, track_id
LIMIT 500
