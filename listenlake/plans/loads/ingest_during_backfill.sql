-- However the two jobs interleave, plays end up as if the ingest had run first.
WITH polled AS (${ingest_recent_plays})
FROM (WITH plays AS (FROM polled) FROM (${backfill_artists}))
