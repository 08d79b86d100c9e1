-- The final credits of waiting plays: from the first success with an artist, else the last success.
WITH deciding AS (
    SELECT track_id AS asked_id, body AS track
    FROM (SELECT DISTINCT * FROM track_lookups WHERE status = 200)
    WINDOW of_track AS (PARTITION BY track_id)
    QUALIFY response_id = coalesce(
        min(response_id) FILTER (body.artists[1].id IS NOT NULL) OVER of_track,
        max(response_id) OVER of_track)
), credits AS (SELECT asked_id, ${track_columns} FROM deciding),
waiting AS (SELECT * FROM plays WHERE primary_artist_id IS NULL)
SELECT listener_id, played_at, w.track_id, c.primary_artist_id, c.artist_name, c.artist_ids,
       c.artist_names
FROM waiting w JOIN credits c ON w.track_id = asked_id
UNION ALL
SELECT listener_id, played_at, track_id, primary_artist_id, artist_name, artist_ids, artist_names
FROM waiting WHERE track_id NOT IN (SELECT asked_id FROM credits)
