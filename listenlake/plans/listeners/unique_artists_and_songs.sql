-- Different artists, songs and track ids, per listener and overall.
SELECT listener_id, count(DISTINCT artist_name) AS artists,
       count(DISTINCT [track_name, artist_name]) AS songs, count(DISTINCT track_id) AS track_ids
FROM plays
GROUP BY ROLLUP (listener_id)
