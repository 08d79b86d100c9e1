-- Each listener's most played genre.
WITH genres AS (${play_genres}),
tagged AS (
    SELECT listener_id, count(DISTINCT (played_at, track_id)) AS plays_with_genre
    FROM genres GROUP BY ALL
)
SELECT listener_id, genre, count(*) AS plays, plays_with_genre
FROM genres JOIN tagged USING (listener_id)
GROUP BY listener_id, genre, plays_with_genre
QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, genre) = 1
