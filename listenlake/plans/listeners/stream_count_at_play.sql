-- Every play with the latest of all figures for its track up to its day.
WITH figures AS (
    SELECT track_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS count_day, stream_count
    FROM stream_counts WHERE stream_count IS NOT NULL
    UNION ALL
    SELECT request_key, day, stream_count
    FROM (${latest_popularity}) JOIN (${load_stream_count_history}) ON uuid = song_uuid
    WHERE feed = 'song'
)
SELECT listener_id, played_at, plays.track_id, count_day, stream_count
FROM plays
LEFT JOIN figures
    ON figures.track_id = plays.track_id AND count_day <= (played_at AT TIME ZONE 'UTC')::DATE
QUALIFY row_number() OVER (PARTITION BY listener_id, played_at, plays.track_id
                           ORDER BY count_day DESC, stream_count DESC) = 1
