-- Every play's genres after the genre backfill.
SELECT listener_id, played_at, track_id, coalesce(p.artist_genres, genres) AS artist_genres,
       p.artist_genres IS NULL AND genres IS NOT NULL AS was_filled
FROM plays p
LEFT JOIN (${latest_tracks}) ON track_id = asked_id
LEFT JOIN (${latest_artists}) ON artist_id = coalesce(primary_artist_id, track.artists[1].id)
