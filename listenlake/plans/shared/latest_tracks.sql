SELECT track_id AS asked_id, body AS track
FROM track_lookups
WHERE status = 200
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC) = 1
