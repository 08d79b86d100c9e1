-- Plays after the artist backfill.
WITH credits AS (SELECT asked_id, ${track_columns} FROM (${latest_tracks}))
SELECT p.* REPLACE (c.primary_artist_id AS primary_artist_id, c.artist_name AS artist_name,
                    c.artist_ids AS artist_ids, c.artist_names AS artist_names)
FROM plays p JOIN credits c ON p.track_id = c.asked_id
WHERE p.primary_artist_id IS NULL
UNION ALL
SELECT * FROM plays
WHERE primary_artist_id IS NOT NULL OR track_id NOT IN (SELECT asked_id FROM credits)
