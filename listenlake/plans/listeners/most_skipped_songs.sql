-- Each listener's ten most skipped songs.
SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id
                          ORDER BY count(*) DESC, track_name, artist_names)::INT AS rank,
       track_name, artist_names, count(*) AS skips
FROM past_skips
GROUP BY listener_id, track_name, artist_names
QUALIFY rank <= 10
