-- Stream counts after the enrichment.
WITH answers AS (${latest_popularity})
SELECT * FROM stream_counts
UNION ALL
SELECT track_id, track_name, artist_names, song.uuid, audience.first_value,
       TIMESTAMPTZ '2026-01-01 00:00:00Z'
FROM (${popularity_candidates})
JOIN answers song ON song.feed = 'song' AND song.request_key = track_id
LEFT JOIN answers audience ON audience.feed = 'audience' AND audience.request_key = song.uuid
WHERE is_new AND song.uuid IS NOT NULL
