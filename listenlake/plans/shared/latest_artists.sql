SELECT artist_id, body, coalesce(list_aggregate(body.genres, 'string_agg', ','), '') AS genres
FROM artist_lookups
WHERE status = 200
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, response_id DESC) = 1
