-- All pairs of listeners with at least half of their artists in common.
WITH tastes AS (
    SELECT *, count(*) OVER (PARTITION BY listener_id) AS size
    FROM (SELECT DISTINCT listener_id, artist_name FROM plays WHERE artist_name IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.listener_id AS listener_a, b.listener_id AS listener_b, count(*) AS shared,
       shared / (max(a.size + b.size) - shared) AS similarity
FROM tastes a JOIN tastes b USING (artist_name)
WHERE a.listener_id < b.listener_id
GROUP BY listener_a, listener_b
HAVING similarity >= 0.5
