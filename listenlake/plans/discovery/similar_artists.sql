-- The five artists whose audiences overlap most with each artist's.
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY artist_name) AS size
    FROM (SELECT DISTINCT artist_name, listener_id FROM plays WHERE artist_name IS NOT NULL)
), pairs AS (
    SELECT a.artist_name, b.artist_name AS similar_artist, count(*) AS shared,
           shared / (max(a.size + b.size) - shared) AS similarity
    FROM audiences a JOIN audiences b USING (listener_id)
    WHERE a.artist_name <> b.artist_name
    GROUP BY a.artist_name, b.artist_name
)
SELECT artist_name,
       row_number() OVER (PARTITION BY artist_name ORDER BY similarity DESC, similar_artist)::INT
           AS rank,
       similar_artist, shared, similarity
FROM pairs
WHERE shared >= 3
QUALIFY rank <= 5
