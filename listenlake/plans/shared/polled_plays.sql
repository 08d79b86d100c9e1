-- Every valid polled play as it was first seen, with its genres.
WITH items AS (
    SELECT listener_id, response_id, generate_subscripts(items, 1) AS position,
           unnest(items).played_at AS time_text, unnest(items).track AS track
    FROM recent_pages
    WHERE status = 200
), flat AS (
    SELECT listener_id, response_id, position, ${instant} AS played_at, ${track_columns}
    FROM items
)
SELECT flat.* EXCLUDE (response_id, position), genres AS artist_genres
FROM flat LEFT JOIN (${latest_artists}) ON primary_artist_id = artist_id
WHERE played_at IS NOT NULL AND track_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listener_id, played_at, track_id
                           ORDER BY response_id, position) = 1
