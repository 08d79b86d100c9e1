-- Plays after adding the polled ones that are later than all of their listener's stored plays.
SELECT * FROM plays
UNION ALL BY NAME
SELECT polled.*
FROM (${polled_plays}) polled
LEFT JOIN (SELECT listener_id, max(played_at) AS cursor FROM plays GROUP BY ALL) USING (listener_id)
WHERE cursor IS NULL OR played_at > cursor
