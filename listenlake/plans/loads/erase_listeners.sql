-- Each listener's rows in each table, of which those who last listened before 2025 keep none.
WITH held AS (
    SELECT 'plays' AS table_name, listener_id FROM plays
    UNION ALL SELECT 'past_skips', listener_id FROM past_skips
    UNION ALL SELECT 'playlist_tracks', listener_id FROM playlist_tracks
    UNION ALL SELECT 'playlist_snapshots', listener_id FROM playlist_snapshots
    UNION ALL SELECT 'history_export', listener_id FROM history_export
    UNION ALL SELECT 'recent_pages', listener_id FROM recent_pages
    UNION ALL SELECT 'playlist_listings', listener_id FROM playlist_listings
    UNION ALL SELECT 'playlist_pages', listener_id FROM playlist_pages
), departed AS (
    SELECT listener_id FROM (FROM plays UNION ALL BY NAME FROM past_skips)
    GROUP BY listener_id HAVING max(epoch(played_at)) < epoch(DATE '2025-01-01')
)
SELECT *, if(erased, 0, rows_before) AS rows_after
FROM (SELECT table_name, listener_id, listener_id IN (FROM departed) AS erased,
             count(*) AS rows_before
      FROM held GROUP BY table_name, listener_id)
