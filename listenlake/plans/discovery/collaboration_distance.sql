-- A breadth-first search from the artist with the most collaborators.
WITH RECURSIVE credits AS (
    SELECT * FROM (SELECT asked_id, unnest(track.artists).id AS artist_id FROM (${latest_tracks}))
    WHERE artist_id <> ''
), links AS (
    SELECT DISTINCT a.artist_id, b.artist_id AS partner
    FROM credits a JOIN credits b USING (asked_id)
), artists AS (SELECT artist_id, count(*) - 1 AS collaborators FROM links GROUP BY artist_id),
reached(artist_id, hops) USING KEY (artist_id) AS (
    (SELECT artist_id, 0 FROM artists ORDER BY collaborators DESC, artist_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT partner, hops + 1
    FROM reached JOIN links USING (artist_id)
    WHERE partner NOT IN (SELECT artist_id FROM recurring.reached)
)
SELECT * FROM artists LEFT JOIN reached USING (artist_id)
