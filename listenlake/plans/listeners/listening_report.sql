-- Each listener's summary, top five artists and top five songs.
WITH totals AS (
    SELECT listener_id, count(*) AS plays, sum(${duration_ms}) AS ms FROM plays GROUP BY ALL
), peaks AS (
    SELECT listener_id, hour(timezone('UTC', played_at))::INT AS peak_hour
    FROM plays
    GROUP BY listener_id, peak_hour
    QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, peak_hour) = 1
)
SELECT listener_id, 'song' AS section, rank, track_name, artist_name, plays
FROM (${top_songs}) WHERE rank <= 5
UNION ALL BY NAME
SELECT 'artist' AS section, * FROM (${top_artists}) WHERE rank <= 5
UNION ALL BY NAME
SELECT listener_id, 'summary' AS section, 1 AS rank, plays, ${rounded_hours} AS hours, peak_hour
FROM totals JOIN peaks USING (listener_id)
