-- Each listener's five songs with the longest runs.
SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id
                          ORDER BY max(plays) DESC, track_name, artist_name)::INT AS rank,
       track_name, artist_name, max(plays) AS max_consecutive_plays
FROM (${play_runs})
GROUP BY listener_id, track_name, artist_name
QUALIFY rank <= 5
