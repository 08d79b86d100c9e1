-- All pairs of playlists with at least four fifths of their tracks in common.
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY listener_id, playlist_id) AS size
    FROM (SELECT DISTINCT listener_id, playlist_id, track_id
          FROM playlist_tracks WHERE track_id IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.listener_id AS listener_a, a.playlist_id AS playlist_a, b.listener_id AS listener_b,
       b.playlist_id AS playlist_b, count(*) AS shared,
       shared / (max(a.size + b.size) - shared) AS similarity
FROM entries a JOIN entries b USING (track_id)
WHERE (a.listener_id, a.playlist_id) < (b.listener_id, b.playlist_id)
GROUP BY listener_a, playlist_a, listener_b, playlist_b
HAVING similarity >= 0.8
