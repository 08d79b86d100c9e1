-- Every export record once, with its time parsed.
SELECT *,
       ${instant} AS played_at,
       string_split(track_uri, ':')[-1] AS track_id,
       file_name GLOB 'Streaming_History_Audio_*.json' AS is_loaded,
       coalesce(starts_with(track_uri, 'music:track:'), false) AS is_music,
       CASE WHEN skipped THEN 'past_skips' ELSE 'plays' END AS target
FROM (SELECT DISTINCT *, ts AS time_text FROM history_export)
