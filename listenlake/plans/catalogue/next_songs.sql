-- The five commonest successors of every song.
WITH adjacent AS (
    SELECT track_name, artist_name, lead(track_name) OVER in_order AS next_track_name,
           lead(artist_name) OVER in_order AS next_artist_name,
           lead(played_at) OVER in_order - played_at AS pause
    FROM plays
    WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_at, track_id)
)
SELECT track_name, artist_name,
       row_number() OVER (song ORDER BY count(*) DESC, next_track_name, next_artist_name)::INT
           AS rank,
       next_track_name, next_artist_name, count(*) AS transitions,
       count(*) / sum(count(*)) OVER song AS share
FROM adjacent
WHERE track_name || artist_name || next_track_name || next_artist_name IS NOT NULL
  AND (track_name <> next_track_name OR artist_name <> next_artist_name)
  AND pause <= INTERVAL 30 MINUTE
GROUP BY track_name, artist_name, next_track_name, next_artist_name
WINDOW song AS (PARTITION BY track_name, artist_name)
QUALIFY rank <= 5
