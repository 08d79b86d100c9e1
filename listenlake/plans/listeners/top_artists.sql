-- Each listener's ten most played artists.
SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id
                          ORDER BY count(*) DESC, artist_name)::INT AS rank,
       artist_name, count(*) AS plays
FROM plays
GROUP BY listener_id, artist_name
QUALIFY rank <= 10
