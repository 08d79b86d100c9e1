-- The first record of every listen that its table does not hold yet.
SELECT *
FROM (${export_records}) ANTI JOIN (${listens}) USING (target, listener_id, played_at, track_id)
WHERE is_loaded AND is_music AND played_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY target, listener_id, played_at, track_id
                           ORDER BY file_name, record_no) = 1
