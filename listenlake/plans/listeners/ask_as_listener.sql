-- The top streaks and table sizes of the listeners with most plays and with most playlist entries.
WITH askers AS (
    (SELECT listener_id FROM plays GROUP BY ALL ORDER BY count(*) DESC, listener_id LIMIT 1)
    UNION
    (SELECT listener_id FROM playlist_tracks GROUP BY ALL ORDER BY count(*) DESC, listener_id LIMIT 1)
)
SELECT s.*,
       (SELECT count(*) FROM plays WHERE listener_id = s.listener_id) AS plays_seen,
       (SELECT count(*) FROM past_skips WHERE listener_id = s.listener_id) AS skips_seen,
       (SELECT count(*) FROM playlist_tracks WHERE listener_id = s.listener_id) AS entries_seen,
       (SELECT count(*) FROM playlist_snapshots WHERE listener_id = s.listener_id) AS snapshots_seen,
       (SELECT count(*) FROM stream_counts) AS stream_counts_seen
FROM (${top_streaks}) s SEMI JOIN askers USING (listener_id)
