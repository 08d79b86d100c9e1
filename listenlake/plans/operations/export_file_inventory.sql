-- The content and time range of every export file.
SELECT listener_id, file_name, is_loaded, count(*) AS records, count(*) FILTER (is_music) AS tracks,
       count(episode_uri) FILTER (NOT is_music) AS episodes,
       count(audiobook_uri) FILTER (NOT is_music AND episode_uri IS NULL) AS audiobooks,
       records - tracks - episodes - audiobooks AS others,
       records - count(played_at) AS bad_times, min(played_at) AS first_at,
       max(played_at) AS last_at
FROM (${export_records})
GROUP BY listener_id, file_name, is_loaded
