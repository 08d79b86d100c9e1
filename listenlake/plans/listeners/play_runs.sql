-- Runs of one song. Within a run, a play's place among all of the listener's plays stays ahead of
-- its place among the plays of that song by the same amount. A play with a null name is alone.
WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY listener_id ORDER BY played_at, track_id) AS place,
           row_number() OVER (PARTITION BY listener_id, track_name, artist_name
                              ORDER BY played_at, track_id) AS place_in_song
    FROM plays
)
SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY min(place)) AS run_id,
       track_name, artist_name, min(played_at) AS first_at, max(played_at) AS last_at,
       count(*) AS plays
FROM placed
GROUP BY listener_id, track_name, artist_name,
         place - if(track_name IS NULL OR artist_name IS NULL, 0, place_in_song)
