-- The primary artists of polled items.
SELECT artist_id, count(DISTINCT listener_id) AS listeners,
       artist_id IN (SELECT artist_id FROM artist_lookups WHERE status = 200) AS answered
FROM (SELECT listener_id, unnest(items).track.artists[1].id AS artist_id
      FROM recent_pages WHERE status = 200)
WHERE artist_id <> ''
GROUP BY artist_id
