-- Plays after adding every polled one that is not stored.
SELECT * FROM plays
UNION ALL BY NAME
SELECT * FROM (${polled_plays}) ANTI JOIN plays USING (listener_id, played_at, track_id)
