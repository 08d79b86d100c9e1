-- The five tables after all loads. Each load sees the tables as the earlier ones left them.
WITH polled AS (${ingest_recent_plays}),
exported AS (WITH plays AS (FROM polled) FROM (${load_history})),
entries AS (${sync_playlists}),
versions AS (${upsert_playlist_snapshots}),
credited AS (WITH plays AS (FROM exported WHERE target = 'plays') FROM (${backfill_artists})),
counted AS (
    WITH plays AS (FROM credited), playlist_tracks AS (FROM entries) FROM (${enrich_stream_counts})
)
SELECT 'plays' AS table_name, (SELECT count(*) FROM plays) AS rows_before, count(*) AS rows_after,
       count(DISTINCT track_id) AS tracks,
       count(*) FILTER (primary_artist_id IS NULL) AS without_artist, NULL::BIGINT AS rows_stamped
FROM credited
UNION ALL
SELECT 'past_skips', (SELECT count(*) FROM past_skips), count(*), count(DISTINCT track_id),
       NULL, NULL
FROM exported WHERE target = 'past_skips'
UNION ALL
SELECT 'playlist_tracks', (SELECT count(*) FROM playlist_tracks), count(*),
       count(DISTINCT track_id), count(*) FILTER (primary_artist_id IS NULL), NULL
FROM entries
UNION ALL
SELECT 'playlist_snapshots', (SELECT count(*) FROM playlist_snapshots), count(*), NULL, NULL,
       count(*) FILTER (last_updated = TIMESTAMPTZ '2026-01-01 00:00:00Z')
FROM versions
UNION ALL
SELECT 'stream_counts', (SELECT count(*) FROM stream_counts), count(*), count(DISTINCT track_id),
       NULL, count(*) FILTER (fetched_at = TIMESTAMPTZ '2026-01-01 00:00:00Z')
FROM counted
