-- Tracks with plays that lack a primary artist id.
SELECT track_id, count(*) AS pending_plays,
       CASE WHEN track_id NOT IN (SELECT track_id FROM track_lookups) THEN 'not_asked'
            WHEN max(asked_id) IS NULL THEN 'failed'
            WHEN max(track.artists[1].id) IS NULL THEN 'no_artist'
            ELSE 'ready' END AS state
FROM plays LEFT JOIN (${latest_tracks}) ON track_id = asked_id
WHERE primary_artist_id IS NULL
GROUP BY track_id
