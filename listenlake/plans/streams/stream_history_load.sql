-- The listens that the exports add, when all records arrive in one batch.
SELECT target, listener_id, played_at, track_id, master_metadata_track_name AS track_name, ms_played
FROM (${new_records})
