-- Repeats in each playlist, and its owner's plays of it.
WITH listed AS (
    SELECT listener_id, playlist_id, track_id, count(track_id) AS copies, min(added_at) AS since
    FROM playlist_tracks GROUP BY ALL
), played AS (
    SELECT listed.*, count(played_at) AS ever,
           count(played_at) FILTER (since IS NULL OR played_at >= since) AS later
    FROM listed LEFT JOIN plays USING (listener_id, track_id)
    GROUP BY ALL
)
SELECT listener_id, playlist_id, sum(copies)::BIGINT AS entries, count(track_id) AS tracks,
       count(*) FILTER (copies > 1) AS repeated_tracks,
       count(track_id) FILTER (ever = 0) AS never_played, sum(later)::BIGINT AS plays_since_added
FROM played
GROUP BY ALL
