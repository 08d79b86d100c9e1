-- Each listener's ten songs with the highest worldwide count.
SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id
                          ORDER BY max(c.stream_count) DESC, p.track_name, artist_name)::INT
           AS rank,
       p.track_name, artist_name, max(c.stream_count) AS stream_count
FROM plays p JOIN stream_counts c USING (track_id)
GROUP BY listener_id, p.track_name, artist_name
QUALIFY rank <= 10
