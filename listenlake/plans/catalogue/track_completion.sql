-- The share of each track that is heard.
SELECT track_id, track.duration_ms AS length_ms, count(*) AS listens,
       avg(least(greatest(ms_played / track.duration_ms, 0), 1)) AS mean_completion,
       count(*) FILTER (10 * ms_played::HUGEINT >= 9 * track.duration_ms::HUGEINT) AS finished
FROM (${listens}) JOIN (${latest_tracks}) ON track_id = asked_id
WHERE track.duration_ms > 0 AND ms_played IS NOT NULL
GROUP BY ALL
