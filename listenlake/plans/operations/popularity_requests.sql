-- New tracks without a uuid, and their uuids without an audience response.
WITH answers AS (${latest_popularity}),
tracks AS (
    SELECT DISTINCT track_id, uuid
    FROM (${popularity_candidates}) LEFT JOIN answers ON feed = 'song' AND request_key = track_id
    WHERE is_new
)
SELECT 'song' AS feed, track_id AS request_key, 1 AS tracks FROM tracks WHERE uuid IS NULL
UNION ALL
SELECT 'audience', uuid, count(*)
FROM tracks
WHERE uuid IS NOT NULL AND uuid NOT IN (SELECT request_key FROM answers WHERE feed = 'audience')
GROUP BY uuid
