-- Listening hours without the polled plays that an export also holds.
WITH kept AS (
    SELECT * FROM plays
    ANTI JOIN (SELECT *, polled_at AS played_at FROM (${cross_source_duplicates}))
        USING (listener_id, played_at, track_id)
)
SELECT * FROM (WITH plays AS (FROM kept) FROM (${listening_hours}))
