-- Lookup responses by feed, day and status.
WITH responses AS (
    SELECT feed, request_key, response_id, fetched_at, status
    FROM popularity_lookups WHERE feed IN ('song', 'audience')
    UNION SELECT 'artist', artist_id, response_id, fetched_at, status FROM artist_lookups
    UNION SELECT 'track', track_id, response_id, fetched_at, status FROM track_lookups
), retried AS (
    SELECT *, EXISTS (SELECT 1 FROM responses later
                      WHERE later.feed = r.feed AND later.request_key = r.request_key
                        AND later.status = 200 AND later.fetched_at > r.fetched_at) AS made_good
    FROM responses r
)
SELECT feed, timezone('UTC', fetched_at)::DATE AS day, status, count(*) AS responses,
       count(DISTINCT request_key) AS request_keys,
       count(*) FILTER (status <> 200 AND made_good) AS recovered
FROM retried
GROUP BY ALL
