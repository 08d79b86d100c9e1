-- Skips against exported plays, per track.
SELECT track_id, count(*) FILTER (target = 'plays') AS plays,
       count(*) FILTER (target <> 'plays') AS skips, skips / count(*) AS skip_rate,
       count(DISTINCT listener_id) AS listeners,
       listeners - count(DISTINCT listener_id) FILTER (target = 'plays') AS always_skipping
FROM (${listens})
WHERE NOT (target = 'plays' AND ms_played IS NULL AND platform IS NULL AND conn_country IS NULL)
GROUP BY track_id
