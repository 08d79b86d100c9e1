-- Each listener's ten most played songs.
SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id
                          ORDER BY count(*) DESC, track_name, artist_name)::INT AS rank,
       track_name, artist_name, count(*) AS plays
FROM plays
GROUP BY listener_id, track_name, artist_name
QUALIFY rank <= 10
