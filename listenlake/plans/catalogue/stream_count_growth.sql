-- Stored stream counts beside the latest ones.
SELECT track_id, song_uuid, max(stream_count) AS stored_count, answer.fetched_at AS checked_at,
       first_value AS latest_count,
       CASE WHEN stored_count > 0 THEN latest_count / stored_count END AS growth
FROM stream_counts
LEFT JOIN (${latest_popularity}) answer ON feed = 'audience' AND request_key = song_uuid
GROUP BY track_id, song_uuid, answer.fetched_at, first_value
