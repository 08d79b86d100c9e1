-- Plays of every credited artist as lead and as guest.
WITH credits AS (
    SELECT listener_id, primary_artist_id,
           unnest(list_distinct(string_split(artist_ids, ','))) AS artist_id
    FROM plays
)
SELECT artist_id, body.name AS artist_name,
       count(*) FILTER (primary_artist_id = artist_id) AS lead_plays,
       count(*) - lead_plays AS guest_plays, count(DISTINCT listener_id) AS listeners
FROM credits LEFT JOIN (${latest_artists}) USING (artist_id)
WHERE artist_id <> ''
GROUP BY artist_id, body.name
