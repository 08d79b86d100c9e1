WITH
-- Every played track's plays, skips, synced playlist entries and stream count, most played first.
-- Spark and DuckDB both accept this text.
facts AS (
    SELECT track_id, 'play' AS kind, NULL AS stream_count FROM plays
    UNION ALL
    SELECT track_id, 'skip', NULL FROM past_skips
    UNION ALL
    SELECT track_id, 'entry', NULL
    FROM playlist_tracks SEMI JOIN playlist_snapshots USING (listener_id, playlist_id)
    UNION ALL
    SELECT track_id, 'count', stream_count FROM stream_counts
), tracks AS (
    SELECT track_id,
           count(*) FILTER (WHERE kind = 'play') AS plays,
           count(*) FILTER (WHERE kind = 'skip') AS skips,
           count(*) FILTER (WHERE kind = 'entry') AS synced_entries,
           max(stream_count) AS stream_count
    FROM facts
    GROUP BY track_id
)
SELECT * FROM tracks WHERE plays > 0 ORDER BY plays DESC, track_id
